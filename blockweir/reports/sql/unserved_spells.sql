WITH service AS {{service_intervals}},
curation AS {{signed_curation}},
moments AS (
    SELECT deployment_id, block_number FROM curation
    UNION SELECT deployment_id, opened FROM service
    UNION SELECT deployment_id, closed FROM service WHERE closed IS NOT NULL
),
states AS (
    SELECT *,
           (
               SELECT coalesce(sum(signal_change), 0)
               FROM curation
               WHERE curation.deployment_id = moments.deployment_id AND curation.block_number <= moments.block_number
           ) AS net,
           EXISTS (
               FROM service
               WHERE service.deployment_id = moments.deployment_id
                 AND opened <= moments.block_number
                 AND coalesce(closed > moments.block_number, true)
           ) AS is_served
    FROM moments
),
turns AS (
    SELECT *, net > 0 AND NOT is_served AS is_queued
    FROM states
    QUALIFY is_queued <> lag(is_queued, 1, false) OVER (PARTITION BY deployment_id ORDER BY block_number)
)
SELECT deployment_id,
       block_number AS start_block,
       net::VARCHAR AS start_signal,
       lead(block_number) OVER timeline AS end_block,
       lead(if(is_served, 'allocation', 'burn')) OVER timeline AS ended_by
FROM turns
WINDOW timeline AS (PARTITION BY deployment_id ORDER BY block_number)
QUALIFY is_queued
