SELECT event_name,
       (row_number() OVER (PARTITION BY event_name ORDER BY [block_number, log_index] DESC))::INTEGER AS recency,
       block_number, log_index, block_timestamp, tx_hash, payer, collector, receiver, tokens
FROM {{live_history}}
WHERE history_table = 'escrow_events'
QUALIFY recency <= 100
