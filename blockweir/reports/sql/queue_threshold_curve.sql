WITH queued AS {{queued_deployments}}
SELECT threshold::BIGINT AS threshold,
       count(deployment_id) AS entries,
       count(*) FILTER (curators = 1) AS single_curator_entries,
       coalesce(sum(base_units), 0) / (SELECT sum(base_units) FROM queued) AS signal_share
FROM unnest([0, 1, 10, 100, 1000, 10000, 100000]) AS thresholds (threshold)
LEFT JOIN queued ON net_signal > threshold
GROUP BY threshold
