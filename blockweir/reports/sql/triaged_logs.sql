-- Each listed log with its values, and the reason why it is not accepted or null.
WITH decoded AS (
    SELECT block_number, block_hash, log_index,
           bool_and(param_value IS NOT NULL) AS is_complete,
           string_agg(param_value, ',' ORDER BY param_index) AS args,
           map(list(param_name), list(param_value)) AS params
    FROM {{log_parameters}}
    GROUP BY ALL
)
SELECT logs.*, args, params, block_timestamp, header.block_hash AS canonical_hash,
       CASE
           WHEN len(topics) <> 1 + len([1 FOR p IN inputs IF p.is_indexed])
             OR len(topics) <> len([1 FOR t IN topics IF regexp_full_match(t, '0x[0-9a-f]{64}')]) THEN 'bad_topics'
           WHEN NOT coalesce(is_complete AND regexp_full_match(data, '0x([0-9a-f]{2})*'), false) THEN 'bad_data'
           WHEN canonical_hash IS NULL THEN 'no_header'
           WHEN canonical_hash <> logs.block_hash THEN 'orphaned'
       END AS reason
FROM {{listed_logs}} AS logs
JOIN decoded USING (block_number, block_hash, log_index)
LEFT JOIN (SELECT DISTINCT * FROM block_headers) AS header ON header.block_number = logs.block_number
