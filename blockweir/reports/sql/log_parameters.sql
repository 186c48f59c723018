-- One row per parameter of each listed log. The value is null where the log does not hold it.
WITH places AS (
    SELECT *, unnest(inputs, recursive := true), generate_subscripts(inputs, 1) AS place
    FROM {{listed_logs}}
),
words AS (
    SELECT *,
           if(
               is_indexed,
               substr(topics[1 + len([1 FOR p IN inputs[:place] IF p.is_indexed])], 3),
               substr(data, 64 * len([1 FOR p IN inputs[:place] IF NOT p.is_indexed]) - 61, 64)
           ) AS word
    FROM places
),
pointers AS (
    SELECT *,
           try_cast('0x0' || ltrim(word, '0') AS INTEGER)::BIGINT * 2 + 3 AS length_at,
           try_cast('0x0' || ltrim(data[length_at : length_at + 63], '0') AS INTEGER)::BIGINT * 2 AS content_digits
    FROM words
)
SELECT block_number, block_hash, log_index, (place - 1)::INTEGER AS param_index, table_name, param_name, abi_type,
       CASE
           WHEN NOT coalesce(regexp_full_match(word, '[0-9a-f]{64}'), false) THEN NULL
           WHEN abi_type = 'address' THEN '0x' || right(word, 40)
           WHEN abi_type = 'bytes32' THEN '0x' || word
           WHEN abi_type = 'bool' THEN (ltrim(word, '0') <> '')::VARCHAR
           WHEN abi_type = 'bytes' THEN if(
               length_at + 63 + content_digits <= length(data),
               '0x' || data[length_at + 64 : length_at + 63 + content_digits],
               NULL
           )
           ELSE list_reduce(
               [digit::BIGNUM FOR digit IN string_split('0' || ltrim(unhex(word)::BIT::VARCHAR, '0'), '')],
               lambda so_far, digit: so_far + so_far + digit
           )::VARCHAR
       END AS param_value
FROM pointers
