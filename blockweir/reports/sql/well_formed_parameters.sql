SELECT parameters.*
FROM {{log_parameters}} AS parameters
JOIN {{triaged_logs}} USING (block_number, block_hash, log_index)
WHERE reason IS NULL OR reason IN ('no_header', 'orphaned')
