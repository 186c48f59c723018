WITH closes AS (
    SELECT block_number,
           log_index,
           allocation_id,
           reward.epoch::BIGINT AS reward_epoch,
           (SELECT max(epoch) FROM {{epoch_boundaries}} WHERE start_block <= closing.block_number) AS observed_epoch
    FROM allocation_events AS closing
    JOIN {{allocation_activity}} USING (allocation_id)
    WHERE event_name = 'AllocationClosed'
)
SELECT *, observed_epoch - reward_epoch AS epochs_behind
FROM closes
