SELECT block_number, log_index, tier, event_name, block_timestamp, tx_hash, curator, deployment_id, tokens, signal
FROM {{live_history}}
WHERE history_table = 'curation_events'
