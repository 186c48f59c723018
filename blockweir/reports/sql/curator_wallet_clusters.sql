WITH RECURSIVE mints AS (FROM curation_events WHERE event_name = 'Signalled'),
links AS (
    SELECT unnest([from_address, to_address]) AS one, unnest([to_address, from_address]) AS other
    FROM {{funding_transfers}}
    WHERE from_address IN (SELECT curator FROM mints) AND to_address IN (SELECT curator FROM mints)
),
connected (curator, other) AS (
    SELECT curator, curator FROM mints
    UNION
    SELECT connected.curator, links.other FROM connected JOIN links ON links.one = connected.other
)
SELECT connected.curator,
       min(other) AS cluster_id,
       count(DISTINCT other) AS cluster_size,
       count(DISTINCT deployment_id) AS cluster_deployments
FROM connected
JOIN mints ON mints.curator = connected.other
GROUP BY connected.curator
