SELECT tokens,
       signal,
       count(*) AS events,
       count(DISTINCT deployment_id) AS deployments,
       count(DISTINCT curator) AS curators,
       count(DISTINCT deployment_id) FILTER (base_units IS NOT NULL) AS queued_deployments,
       min(block_number) AS first_block,
       max(block_number) AS last_block
FROM curation_events
LEFT JOIN {{queued_deployments}} USING (deployment_id)
WHERE event_name = 'Signalled'
GROUP BY tokens, signal
HAVING deployments >= 3
