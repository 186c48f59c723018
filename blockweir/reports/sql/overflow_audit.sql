WITH wide_columns (history_table, names) AS (
    VALUES ('allocation_events', ['tokens', 'old_tokens', 'current_epoch']),
           ('reward_events',
            ['tokens_rewards', 'tokens_indexer_rewards', 'tokens_delegation_rewards', 'current_epoch']),
           ('fee_events', ['tokens_collected', 'tokens_curators']),
           ('curation_events', ['tokens', 'signal', 'curation_tax']),
           ('dispute_events',
            ['tokens', 'disputed_block', 'stake_snapshot', 'cancellable_at', 'tokens_slash', 'tokens_rewards']),
           ('escrow_events', ['tokens', 'thaw_end_timestamp']),
           ('token_transfers', ['tokens'])
),
cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {{all_history}})
    ON COLUMNS(* EXCLUDE (history_table)) INTO NAME column_name VALUE cell
)
SELECT history_table,
       column_name,
       count(cell) AS n_values,
       count(*) FILTER (length(cell) > 38) AS n_overflow,
       last(cell ORDER BY length(cell), cell) AS max_value
FROM (SELECT history_table, unnest(names) AS column_name FROM wide_columns)
LEFT JOIN cells USING (history_table, column_name)
GROUP BY history_table, column_name
