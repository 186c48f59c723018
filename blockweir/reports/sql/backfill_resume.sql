SELECT block_number // 81920 * 81920 AS window_start,
       count(*) AS logs,
       count(table_name) - count(reason) AS stored,
       count(reason) AS rejected,
       count(*) - count(table_name) AS skipped
FROM (SELECT DISTINCT block_number, block_hash, log_index FROM raw_logs)
LEFT JOIN {{triaged_logs}} USING (block_number, block_hash, log_index)
GROUP BY window_start
