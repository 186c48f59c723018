SELECT indexer,
       count(*) AS closes,
       count(*) FILTER (force_closed = 'true') AS forced_closes,
       bool_or(force_closed = 'true') FILTER (force_closed IN ('true', 'false')) AS any_forced,
       bool_and(force_closed = 'true') FILTER (force_closed IN ('true', 'false')) AS all_forced
FROM allocation_events
WHERE event_name = 'AllocationClosed'
GROUP BY indexer
