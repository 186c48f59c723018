-- The five main views over history and tip, as one list.
WITH live AS {{live_history}}
FROM (
    WITH allocation_events AS (FROM live WHERE history_table = 'allocation_events'),
         reward_events AS (FROM live WHERE history_table = 'reward_events'),
         fee_events AS (FROM live WHERE history_table = 'fee_events'),
         curation_events AS (FROM live WHERE history_table = 'curation_events'),
         dispute_events AS (FROM live WHERE history_table = 'dispute_events'),
         escrow_events AS (FROM live WHERE history_table = 'escrow_events')
    SELECT 'deployment_signal' AS view_name, deployment_id AS id, NULL::VARCHAR AS status, net_signal AS amount
    FROM {{deployment_signal}}
    UNION ALL SELECT 'allocation_states', id, status, allocated_tokens FROM {{allocation_states}}
    UNION ALL SELECT 'epoch_totals', id::VARCHAR, NULL, query_fees_collected FROM {{epoch_totals}}
    UNION ALL SELECT 'dispute_outcomes', id, status, deposit FROM {{dispute_outcomes}}
    UNION ALL SELECT 'escrow_ledger', id, NULL, amount FROM {{escrow_ledger}}
)
