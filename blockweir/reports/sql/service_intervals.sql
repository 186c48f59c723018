-- Each creation with the first block, if any, in which its id is closed.
SELECT deployment_id,
       block_number AS opened,
       (
           SELECT min(closing.block_number)
           FROM allocation_events AS closing
           WHERE closing.event_name = 'AllocationClosed' AND closing.allocation_id = opening.allocation_id
       ) AS closed
FROM allocation_events AS opening
WHERE event_name = 'AllocationCreated'
