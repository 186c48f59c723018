-- All the values behind the estimated quantiles of net signal, ascending.
SELECT if(open_allocations IS NULL, 'unserved', 'served') AS population,
       list_sort(list(net_signal::DOUBLE / 1e18)) AS members
FROM {{deployment_signal}}
LEFT JOIN {{open_allocations}} USING (deployment_id)
WHERE net_signal::HUGEINT > 0
GROUP BY population
