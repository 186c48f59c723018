SELECT opening.block_number,
       opening.log_index,
       opening.allocation_id,
       opening.deployment_id,
       coalesce(sum(signal_change), 0)::VARCHAR AS net_signal,
       max(earlier.block_number) AS last_curation_block
FROM allocation_events AS opening
LEFT JOIN {{signed_curation}} AS earlier
       ON earlier.deployment_id = opening.deployment_id
      AND [earlier.block_number, earlier.log_index] < [opening.block_number, opening.log_index]
WHERE opening.event_name = 'AllocationCreated'
GROUP BY ALL
