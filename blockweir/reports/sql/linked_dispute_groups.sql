WITH RECURSIVE links AS (
    SELECT unnest([dispute_id, linked_dispute_id]) AS one, unnest([linked_dispute_id, dispute_id]) AS other
    FROM dispute_events
    WHERE event_name = 'DisputeLinked' AND linked_dispute_id IS NOT NULL
),
connected (dispute_id, other) AS (
    SELECT one, one FROM links
    UNION
    SELECT connected.dispute_id, links.other FROM connected JOIN links ON links.one = connected.other
)
SELECT dispute_id,
       min(other) AS group_id,
       count(*) AS group_size,
       count(*) FILTER (other NOT IN (SELECT dispute_id FROM {{dispute_endings}})) AS unresolved
FROM connected
GROUP BY dispute_id
