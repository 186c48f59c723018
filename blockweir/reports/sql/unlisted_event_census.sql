SELECT watched.contract_alias,
       coalesce(lower(topics[1]), 'none') AS topic0,
       event_name,
       count(DISTINCT (block_number, block_hash, log_index)) AS logs,
       min(block_number) AS first_block,
       max(block_number) AS last_block
FROM raw_logs
JOIN contract_manifest AS watched ON watched.address = lower(raw_logs.address) AND block_number >= start_block
LEFT JOIN abi_events ON abi_events.contract_alias = watched.contract_alias AND abi_events.topic0 = lower(topics[1])
WHERE event_name IS NULL OR NOT list_contains(event_names, event_name)
GROUP BY ALL
