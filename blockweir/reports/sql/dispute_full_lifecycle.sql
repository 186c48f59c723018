WITH raised AS (
    SELECT DISTINCT ON (dispute_id) *
    FROM dispute_events
    WHERE event_name LIKE '%DisputeCreated'
    ORDER BY block_number, log_index
),
ended AS (
    SELECT DISTINCT ON (dispute_id) *, count(*) OVER (PARTITION BY dispute_id) AS endings
    FROM {{dispute_endings}}
    ORDER BY block_number, log_index
)
SELECT dispute_id,
       replace(raised.event_name, 'DisputeCreated', '') AS kind,
       raised.indexer,
       raised.fisherman,
       raised.block_timestamp AS created_at,
       coalesce(replace(ended.event_name, 'Dispute', ''), 'Undecided') AS status,
       ended.block_timestamp AS resolved_at,
       resolved_at - created_at AS seconds_open,
       coalesce(endings, 0) AS resolutions
FROM raised
LEFT JOIN ended USING (dispute_id)
