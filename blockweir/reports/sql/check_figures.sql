SELECT *
FROM {{check_populations}}
POSITIONAL JOIN {{check_port_queue}}
