SELECT table_name, block_number, log_index, block_hash, block_timestamp, tx_hash, address, args
FROM {{triaged_logs}}
WHERE reason IS NULL
