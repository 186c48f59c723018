SELECT block_number, block_hash, log_index, tx_hash, listed.address, table_name, event_name, inputs,
       [lower(topic) FOR topic IN topics] AS topics,
       lower(data) AS data,
       count(*) AS copies
FROM {{allowlisted_events}} AS listed
JOIN abi_events USING (contract_alias, event_name)
JOIN raw_logs ON lower(raw_logs.address) = listed.address AND lower(topics[1]) = topic0
WHERE block_number >= start_block
GROUP BY ALL
