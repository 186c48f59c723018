-- What the reward rate model is fitted to.
WITH created AS (
    SELECT DISTINCT ON (allocation_id) *
    FROM allocation_events
    WHERE event_name = 'AllocationCreated'
    ORDER BY block_number, log_index
),
rewarded AS (SELECT DISTINCT ON (allocation_id) * FROM reward_events ORDER BY block_number, log_index)
SELECT allocation_id,
       tokens_rewards::DOUBLE / 1e18 AS reward,
       tokens::DOUBLE / 1e18 AS stake,
       rewarded.block_timestamp - created.block_timestamp AS seconds
FROM created
JOIN rewarded USING (allocation_id)
WHERE reward > 0 AND stake > 0 AND seconds > 0
