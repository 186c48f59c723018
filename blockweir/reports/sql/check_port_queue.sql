SELECT count(deployment_id) AS unserved_signalled,
       count(queue_rank) AS unserved_over_1000,
       max(queued.net_signal) AS largest_net_signal
FROM {{queued_deployments}} AS queued
LEFT JOIN {{port_queue_threshold}} USING (deployment_id)
