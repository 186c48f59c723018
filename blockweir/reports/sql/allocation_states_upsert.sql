WITH live AS {{live_history}}
FROM (
    WITH allocation_events AS (FROM live WHERE history_table = 'allocation_events'),
         reward_events AS (FROM live WHERE history_table = 'reward_events'),
         fee_events AS (FROM live WHERE history_table = 'fee_events')
    FROM {{allocation_summaries}}
)
