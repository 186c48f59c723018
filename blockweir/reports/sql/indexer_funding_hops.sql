WITH RECURSIVE paths (holder, hops, block_number, log_index) AS (
    SELECT indexer, 0, -1::BIGINT, -1::BIGINT FROM allocation_events
    UNION
    SELECT step.to_address, hops + 1, step.block_number, step.log_index
    FROM paths
    JOIN {{funding_transfers}} AS step ON step.from_address = paths.holder
    WHERE [step.block_number, step.log_index] > [paths.block_number, paths.log_index]
)
SELECT curator, min(hops) AS hops, nullif(min(block_number), -1) AS first_funded_block
FROM (SELECT DISTINCT curator FROM curation_events WHERE event_name = 'Signalled')
LEFT JOIN paths ON holder = curator
GROUP BY curator
