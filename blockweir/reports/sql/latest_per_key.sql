SELECT DISTINCT ON (indexer, deployment_id)
       indexer, deployment_id, block_number, log_index, block_timestamp,
       allocation_id, poi, poi_metadata, tokens_rewards, current_epoch
FROM reward_events
ORDER BY block_number DESC, log_index DESC
