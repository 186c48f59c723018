WITH bound AS (
    SELECT least((SELECT max(block_number) FROM allocation_events), (SELECT max(block_number) FROM peer_entities))
),
ours AS (
    SELECT allocation_id, min(block_number) FILTER (event_name = 'AllocationClosed') AS our_closed_block
    FROM allocation_events
    WHERE block_number <= (FROM bound)
    GROUP BY allocation_id
    HAVING bool_or(event_name = 'AllocationCreated')
),
theirs AS (
    SELECT lower(entity_id) AS allocation_id,
           min(closed_block) FILTER (closed_block <= (FROM bound)) AS their_closed_block
    FROM peer_entities
    WHERE entity_type = 'Allocation' AND block_number <= (FROM bound)
    GROUP BY allocation_id
)
SELECT allocation_id,
       CASE
           WHEN theirs.allocation_id IS NULL THEN 'only_ours'
           WHEN ours.allocation_id IS NULL THEN 'only_theirs'
           WHEN our_closed_block <> their_closed_block THEN 'closed_block'
           WHEN our_closed_block IS DISTINCT FROM their_closed_block THEN 'status'
       END AS issue,
       our_closed_block,
       their_closed_block
FROM ours
FULL JOIN theirs USING (allocation_id)
WHERE issue IS NOT NULL
