WITH deliveries AS (
    SELECT *, epoch_us(fetched_at) // 1000000 AS fetched, fetched - block_timestamp AS seconds_late
    FROM raw_logs
    LEFT JOIN (SELECT DISTINCT * FROM block_headers) USING (block_number, block_hash)
)
SELECT fetched // 3600 * 3600 AS hour_start,
       count(*) AS deliveries,
       count(DISTINCT (block_number, block_hash, log_index)) AS logs,
       max(block_number) AS head_block,
       count(DISTINCT (block_number, block_hash, log_index)) FILTER (seconds_late > 600) AS late_logs,
       max(seconds_late) AS max_lag_seconds
FROM deliveries
GROUP BY hour_start
