WITH dependent AS (
    SELECT deployment_id, any_value(indexer) AS indexer
    FROM {{unclosed_creations}}
    GROUP BY deployment_id
    HAVING count(DISTINCT indexer) = 1
)
SELECT indexer,
       count(*) AS deployments,
       sum(net_signal::HUGEINT)::VARCHAR AS signal_at_risk,
       first(deployment_id ORDER BY net_signal::HUGEINT DESC, deployment_id) AS largest_deployment
FROM dependent
JOIN {{deployment_signal}} USING (deployment_id)
WHERE net_signal::HUGEINT > 0
GROUP BY indexer
