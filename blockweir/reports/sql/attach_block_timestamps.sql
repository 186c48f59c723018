SELECT DISTINCT block_number, block_hash, log_index, tx_hash, block_timestamp
FROM raw_logs
LEFT JOIN block_headers USING (block_number, block_hash)
