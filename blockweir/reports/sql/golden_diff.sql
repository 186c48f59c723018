WITH first_half AS (
    FROM allocation_events
    WHERE block_number <= (SELECT (min(block_number) + max(block_number)) // 2 FROM allocation_events)
),
pinned AS (WITH allocation_events AS (FROM first_half) FROM {{open_allocations}}),
latest AS {{open_allocations}}
SELECT 'missing' AS side, * FROM (FROM pinned EXCEPT ALL FROM latest)
UNION ALL
SELECT 'unexpected', * FROM (FROM latest EXCEPT ALL FROM pinned)
