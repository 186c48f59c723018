WITH events AS (
    SELECT event_name, block_number, log_index FROM {{live_history}}
    UNION ALL
    SELECT event_name, block_number, log_index
    FROM {{triaged_logs}}
    ANTI JOIN {{logged_history}} USING (block_number, log_index)
    WHERE reason IS NULL
),
coverage AS (
    SELECT event_name, count(*) AS n_rows,
           arg_max(printf('%012d-%06d', block_number, log_index), (block_number, log_index)) AS newest_id
    FROM events
    GROUP BY event_name
),
parameters AS (
    SELECT table_name, event_name, unnest(inputs, recursive := true), generate_subscripts(inputs, 1) AS place
    FROM {{allowlisted_events}}
    JOIN abi_events USING (contract_alias, event_name)
)
SELECT table_name, (place - 1)::INTEGER AS param_index, param_name, abi_type,
       abi_type = 'uint256' AS big_int, abi_type = 'bool' AS text_bool, coalesce(n_rows, 0) AS n_rows, newest_id
FROM parameters
LEFT JOIN coverage USING (event_name)
