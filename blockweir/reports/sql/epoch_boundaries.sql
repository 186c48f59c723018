WITH sightings AS (
    SELECT current_epoch::BIGINT AS epoch, min(block_number) AS lowest, max(block_number) AS highest
    FROM (FROM allocation_events WHERE event_name = 'AllocationCreated' UNION ALL BY NAME FROM reward_events)
    WHERE current_epoch IS NOT NULL
    GROUP BY ALL
)
SELECT this.epoch,
       this.lowest AS start_block,
       coalesce(successor.lowest - 1, this.highest) AS end_block,
       this.highest AS last_seen,
       'observed' AS boundary_source
FROM sightings AS this
ASOF LEFT JOIN sightings AS successor ON this.epoch < successor.epoch
