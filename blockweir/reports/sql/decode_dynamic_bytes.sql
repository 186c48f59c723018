SELECT block_number, block_hash, log_index, param_name, table_name,
       length(param_value) // 2 - 1 AS byte_length,
       param_value AS content
FROM {{well_formed_parameters}}
WHERE abi_type = 'bytes'
