SELECT address, coalesce(sum(received - sent), 0)::VARCHAR AS balance, count(DISTINCT seq) AS transfers
FROM (SELECT curator AS address FROM curation_events UNION SELECT indexer FROM allocation_events)
LEFT JOIN {{transfer_legs}} USING (address)
GROUP BY address
