WITH watched AS (
    SELECT DISTINCT block_number, block_hash, log_index,
           NOT coalesce(regexp_full_match(lower(topics[1]), '0x[0-9a-f]{64}'), false) AS lacks_signature
    FROM raw_logs
    JOIN contract_manifest AS contract ON lower(raw_logs.address) = contract.address AND block_number >= start_block
),
judged AS (
    SELECT block_number,
           lacks_signature OR coalesce(reason LIKE 'bad%', false) AS is_garbled,
           block_number NOT IN (SELECT block_number FROM block_headers) AS lacks_header
    FROM watched
    LEFT JOIN {{log_rejects}} USING (block_number, block_hash, log_index)
)
SELECT block_number // 81920 * 81920 AS window_start,
       min(block_number) AS first_block,
       max(block_number) AS last_block,
       count(*) FILTER (is_garbled) AS garbled_logs,
       count(DISTINCT block_number) FILTER (lacks_header) AS missing_headers
FROM judged
WHERE is_garbled OR lacks_header
GROUP BY window_start
