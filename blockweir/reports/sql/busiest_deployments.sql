SELECT deployment_id, count(*) AS events, (sum(count(*)) OVER ())::BIGINT AS total_events
FROM {{all_history}}
WHERE history_table IN ('curation_events', 'allocation_events', 'reward_events', 'fee_events')
GROUP BY deployment_id
ORDER BY events DESC, deployment_id
LIMIT 20
