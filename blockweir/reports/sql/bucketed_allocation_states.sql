FROM {{allocation_states}}
