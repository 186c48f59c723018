-- Per allocation id: its latest resize, its latest reward and the sum of its fees.
SELECT allocation_id,
       last(tokens ORDER BY block_number, log_index) FILTER (event_name = 'AllocationResized') AS resized_to,
       last({'poi': poi, 'tokens': tokens_rewards, 'epoch': current_epoch} ORDER BY block_number, log_index)
           FILTER (event_name = 'IndexingRewardsCollected') AS reward,
       coalesce(sum(tokens_collected::HUGEINT), 0)::VARCHAR AS query_fees_collected,
       first({'indexer': indexer, 'deployment_id': deployment_id, 'tokens': tokens} ORDER BY block_number, log_index)
           FILTER (event_name = 'AllocationCreated') AS creation,
       min(block_number) FILTER (event_name = 'AllocationClosed') AS first_close,
       max(block_number) AS updated_block
FROM (FROM allocation_events UNION ALL BY NAME FROM reward_events UNION ALL BY NAME FROM fee_events)
GROUP BY allocation_id
