SELECT opening.allocation_id AS id,
       opening.indexer,
       opening.deployment_id AS subgraph_deployment,
       coalesce(flow.net_tokens, '0') AS signalled_tokens,
       coalesce(resized_to, opening.tokens) AS allocated_tokens,
       opening.current_epoch::BIGINT AS created_at_epoch,
       opening.block_timestamp AS created_at,
       closing.block_timestamp AS closed_at,
       if(closed_at IS NOT NULL, reward.epoch::BIGINT, NULL) AS closed_at_epoch,
       reward.poi AS poi,
       coalesce(reward.tokens, '0') AS indexing_rewards,
       query_fees_collected,
       if(closed_at IS NOT NULL, 'Closed', 'Active') AS status,
       closing.force_closed,
       opening.block_number AS created_at_block,
       closing.block_number AS closed_at_block
FROM allocation_events AS opening
JOIN {{allocation_activity}} USING (allocation_id)
LEFT JOIN {{signed_net_flow}} AS flow USING (deployment_id)
LEFT JOIN allocation_events AS closing
       ON closing.allocation_id = opening.allocation_id AND closing.event_name = 'AllocationClosed'
WHERE opening.event_name = 'AllocationCreated'
