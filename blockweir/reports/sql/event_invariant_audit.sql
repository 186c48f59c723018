WITH judged AS (
    SELECT history_table,
           block_number,
           log_index,
           coalesce(allocation_id, deployment_id) AS subject,
           allocation_id IS NOT NULL
               AND NOT bool_or(event_name = 'AllocationCreated') OVER (PARTITION BY allocation_id) AS no_creation,
           event_name = 'AllocationCreated' AND row_number() OVER same_kind > 1 AS repeated_creation,
           event_name = 'AllocationClosed' AND row_number() OVER same_kind > 1 AS repeated_close,
           event_name = 'AllocationResized' AND old_tokens <> lag(
               if(event_name IN ('AllocationCreated', 'AllocationResized'), tokens, NULL) IGNORE NULLS
           ) OVER life AS resize_break,
           tokens_rewards::HUGEINT - tokens_indexer_rewards::HUGEINT
               <> tokens_delegation_rewards::HUGEINT AS reward_split,
           event_name = 'Burned'
               AND sum(if(event_name = 'Burned', -1, 1) * signal::HUGEINT) OVER holding < 0 AS overdrawn_burn
    FROM {{all_history}}
    WHERE history_table IN ('allocation_events', 'reward_events', 'fee_events', 'curation_events')
    WINDOW life AS (PARTITION BY allocation_id ORDER BY block_number, log_index),
           same_kind AS (PARTITION BY allocation_id, event_name ORDER BY block_number, log_index),
           holding AS (PARTITION BY curator, deployment_id ORDER BY block_number, log_index)
)
SELECT rule, history_table, block_number, log_index, subject
FROM (
    UNPIVOT judged
    ON no_creation, repeated_creation, repeated_close, resize_break, reward_split, overdrawn_burn
    INTO NAME rule VALUE is_broken
)
WHERE is_broken
