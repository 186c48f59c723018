SELECT history_table, block_number, log_index, event_name, tx_hash, block_timestamp, args
FROM {{logged_history}}
ANTI JOIN {{all_history}} USING (history_table, block_number, log_index)
WHERE NOT is_tip
