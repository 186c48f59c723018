WITH events AS (FROM allocation_events UNION ALL BY NAME FROM reward_events),
idle AS (
    SELECT allocation_id,
           max(block_timestamp) AS last_active,
           (SELECT max(block_timestamp) FROM events) - last_active AS idle_seconds
    FROM events
    WHERE event_name IN ('AllocationCreated', 'IndexingRewardsCollected')
    GROUP BY allocation_id
)
SELECT allocation_id,
       indexer,
       deployment_id,
       last_active,
       idle_seconds // 86400 AS idle_days,
       min(idle_seconds) OVER (PARTITION BY deployment_id) > 28 * 86400 AS deployment_all_stale
FROM {{allocation_summaries}}
JOIN idle USING (allocation_id)
WHERE status = 'Active'
QUALIFY idle_seconds > 28 * 86400
