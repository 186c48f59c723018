SELECT *, contract_alias || '_' || lower(regexp_replace(event_name, '([A-Z])', '_\1', 'g')) AS table_name
FROM (SELECT contract_alias, address, start_block, unnest(event_names) AS event_name FROM contract_manifest)
