WITH steps AS (
    SELECT *, lead(block_number) OVER life AS to_block, lead(event_name) OVER life AS ended_by
    FROM allocation_events
    WINDOW life AS (PARTITION BY allocation_id ORDER BY block_number, log_index)
)
SELECT allocation_id,
       (row_number() OVER (PARTITION BY allocation_id ORDER BY block_number, log_index))::INTEGER AS version,
       tokens,
       block_number AS from_block,
       to_block,
       ended_by
FROM steps
WHERE event_name <> 'AllocationClosed'
