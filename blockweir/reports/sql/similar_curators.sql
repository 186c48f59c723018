WITH sets AS (
    SELECT curator, list(DISTINCT deployment_id) AS members
    FROM curation_events
    WHERE event_name = 'Signalled'
    GROUP BY curator
    HAVING len(members) >= 3
)
SELECT a.curator AS curator_a,
       b.curator AS curator_b,
       len(list_intersect(a.members, b.members)) AS shared,
       shared / (len(a.members) + len(b.members) - shared) AS similarity
FROM sets AS a
JOIN sets AS b ON a.curator < b.curator
WHERE similarity >= 0.6
