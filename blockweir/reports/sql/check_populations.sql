SELECT count(net_signal) AS deployments_ever_signalled,
       count(*) FILTER (net_signal::HUGEINT > 0) AS still_signalled,
       count(open_allocations) AS deployments_with_open_alloc
FROM {{deployment_signal}}
FULL JOIN {{open_allocations}} USING (deployment_id)
