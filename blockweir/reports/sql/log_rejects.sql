SELECT block_number, block_hash, log_index, table_name, tx_hash, reason
FROM {{triaged_logs}}
WHERE reason IS NOT NULL
