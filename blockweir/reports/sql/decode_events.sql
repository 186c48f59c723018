SELECT * FROM {{well_formed_parameters}} WHERE abi_type <> 'bytes'
