WITH live AS {{live_history}}
FROM (
    WITH curation_events AS (FROM live WHERE history_table = 'curation_events'),
         allocation_events AS (FROM live WHERE history_table = 'allocation_events')
    FROM {{port_queue}}
)
