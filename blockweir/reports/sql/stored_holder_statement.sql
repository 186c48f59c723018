FROM {{holder_statement}}
