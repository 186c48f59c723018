SELECT printf('%012d-%06d', block_number, log_index) AS entity_id,
       block_number, block_hash, block_timestamp, tx_hash, log_index, address,
       indexer, allocation_id, deployment_id, tokens, current_epoch
FROM allocation_events
WHERE event_name = 'AllocationCreated'
