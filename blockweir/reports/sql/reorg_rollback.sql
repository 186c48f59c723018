SELECT block_number, block_hash, log_index, table_name, tx_hash, canonical_hash, remined_block
FROM {{triaged_logs}}
LEFT JOIN (
    SELECT tx_hash, min(block_number) AS remined_block
    FROM raw_logs
    JOIN block_headers USING (block_number, block_hash)
    GROUP BY tx_hash
) USING (tx_hash)
WHERE reason = 'orphaned'
