SELECT deployment_id, count(*) AS open_allocations, count(DISTINCT indexer) AS indexers
FROM {{unclosed_creations}}
GROUP BY deployment_id
