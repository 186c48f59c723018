SELECT deployment_id,
       row_number() OVER (ORDER BY base_units DESC, deployment_id) AS queue_rank,
       net_signal,
       grt_signalled,
       curators
FROM {{queued_deployments}}
WHERE net_signal > 1000
ORDER BY queue_rank
