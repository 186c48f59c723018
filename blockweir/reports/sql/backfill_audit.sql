WITH logs AS {{triaged_logs}}
SELECT 'stored' AS measure, 'events' AS subject, count(*) AS n FROM logs WHERE reason IS NULL
UNION ALL
SELECT 'rejected', reason, count(*) FROM logs WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'overflow', table_name || '.' || parameter.key AS subject, count(*)
FROM (SELECT table_name, unnest(map_entries(params)) AS parameter, inputs FROM logs WHERE reason IS NULL)
WHERE len(parameter.value) > 38 AND parameter.key IN [p.param_name FOR p IN inputs IF p.abi_type LIKE 'uint%']
GROUP BY subject
