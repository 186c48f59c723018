SELECT *
FROM allocation_events AS opening
WHERE event_name = 'AllocationCreated'
  AND NOT EXISTS (
      FROM allocation_events AS closing
      WHERE closing.event_name = 'AllocationClosed' AND closing.allocation_id = opening.allocation_id
  )
