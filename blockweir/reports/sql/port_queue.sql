SELECT deployment_id, net_signal, grt_signalled, curators
FROM {{queued_deployments}}
ORDER BY base_units DESC, deployment_id
