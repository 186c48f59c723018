SELECT indexer,
       count(*) FILTER (event_name = 'AllocationCreated') AS allocations,
       count(served) AS active_allocations,
       count(DISTINCT served) AS deployments_served,
       coalesce(sum(tokens_rewards::HUGEINT), 0)::VARCHAR AS total_rewards,
       coalesce(sum(tokens_delegation_rewards::HUGEINT), 0)::VARCHAR AS delegator_rewards,
       coalesce(sum(tokens_collected::HUGEINT), 0)::VARCHAR AS query_fees,
       count(DISTINCT dispute_id) FILTER (event_name = 'DisputeAccepted') AS disputes_lost
FROM (
    SELECT indexer, event_name FROM allocation_events
    UNION ALL BY NAME SELECT indexer, deployment_id AS served FROM {{unclosed_creations}}
    UNION ALL BY NAME SELECT indexer, tokens_rewards, tokens_delegation_rewards FROM reward_events
    UNION ALL BY NAME SELECT service_provider AS indexer, tokens_collected FROM fee_events
    UNION ALL BY NAME SELECT indexer, event_name, dispute_id FROM dispute_events
)
WHERE indexer IS NOT NULL
GROUP BY indexer
