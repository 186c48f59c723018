SELECT parameters.table_name,
       param_name,
       count(*) AS n_values,
       count(*) FILTER (length(param_value) > 38) AS n_overflow,
       first(param_value ORDER BY length(param_value), param_value) AS min_value,
       last(param_value ORDER BY length(param_value), param_value) AS max_value,
       sum(param_value::BIGNUM)::VARCHAR AS total
FROM {{log_parameters}} AS parameters
JOIN {{triaged_logs}} USING (block_number, block_hash, log_index)
WHERE reason IS NULL AND abi_type = 'uint256'
GROUP BY ALL
