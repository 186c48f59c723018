SELECT block_number, block_hash, log_index, table_name, address, tx_hash, copies
FROM {{listed_logs}}
