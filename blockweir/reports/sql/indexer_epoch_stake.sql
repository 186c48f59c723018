WITH open_then AS (
    SELECT epoch,
           first(indexer ORDER BY block_number, log_index) FILTER (event_name = 'AllocationCreated') AS indexer,
           coalesce(
               last(tokens ORDER BY block_number, log_index) FILTER (event_name = 'AllocationResized'),
               first(tokens ORDER BY block_number, log_index) FILTER (event_name = 'AllocationCreated')
           ) AS size
    FROM {{epoch_boundaries}}
    JOIN allocation_events ON block_number <= end_block
    GROUP BY epoch, allocation_id
    HAVING bool_or(event_name = 'AllocationCreated') AND NOT bool_or(event_name = 'AllocationClosed')
)
SELECT epoch, indexer, count(*) AS open_allocations, sum(size::HUGEINT)::VARCHAR AS staked_tokens
FROM open_then
GROUP BY epoch, indexer
