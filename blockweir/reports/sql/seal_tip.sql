SELECT history_table,
       event_name,
       count(*) FILTER (tier = 'sealed') AS rows_before,
       count(*) AS rows_after,
       max(block_number) AS last_block,
       coalesce(
           sum(CASE history_table
                   WHEN 'reward_events' THEN tokens_rewards
                   WHEN 'fee_events' THEN tokens_collected
                   ELSE tokens
               END::HUGEINT),
           0
       )::VARCHAR AS tokens_total
FROM {{live_history}}
GROUP BY history_table, event_name
