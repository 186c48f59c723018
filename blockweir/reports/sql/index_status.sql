SELECT table_name, count(seq) AS n_rows, min(block_number) AS first_block, max(block_number) AS last_block
FROM {{allowlisted_events}}
LEFT JOIN {{all_history}} USING (address, event_name)
GROUP BY table_name
