WITH history AS (FROM {{all_history}} WHERE history_table IN ('allocation_events', 'reward_events', 'escrow_events')),
bound AS (
    SELECT least((SELECT max(block_number) FROM history), (SELECT max(block_number) FROM peer_entities)) AS block
),
mine AS (FROM history WHERE block_number <= (FROM bound)),
peer AS (SELECT *, lower(entity_id) AS id FROM peer_entities WHERE block_number <= (FROM bound)),
peer_allocations AS (FROM peer WHERE entity_type = 'Allocation'),
figures (measure, ours, theirs) AS (
    SELECT 'active_allocations',
           (WITH allocation_events AS (FROM mine) SELECT count(*) FROM {{unclosed_creations}}),
           (SELECT count(DISTINCT id) - count(DISTINCT id) FILTER (closed_block <= (FROM bound)) FROM peer_allocations)
    UNION ALL
    SELECT 'max_epoch',
           (SELECT max(current_epoch::BIGINT) FROM mine),
           (SELECT max(created_epoch) FROM peer_allocations)
    UNION ALL
    SELECT measure,
           (SELECT count(*) FROM mine WHERE event_name = kind),
           (SELECT count(DISTINCT id) FROM peer WHERE entity_type = kind)
    FROM (VALUES ('deposits', 'Deposit'), ('collections', 'EscrowCollected')) AS kinds (measure, kind)
)
SELECT measure, (FROM bound) AS bound_block, ours, theirs, ours - theirs AS gap, gap / nullif(theirs, 0) AS relative_gap
FROM figures
