SELECT block_number,
       log_index,
       payer,
       collector,
       receiver,
       tokens,
       CASE lead(event_name) OVER account
           WHEN 'Withdraw' THEN 'Withdrawn'
           WHEN 'CancelThaw' THEN 'Cancelled'
           WHEN 'Thaw' THEN 'Replaced'
           ELSE 'Pending'
       END AS outcome,
       lead(block_number) OVER account AS ended_block,
       lead(block_timestamp) OVER account - block_timestamp AS seconds_waited,
       lead(if(event_name = 'Withdraw', tokens, NULL)) OVER account AS withdrawn_tokens
FROM escrow_events
WHERE event_name IN ('Thaw', 'CancelThaw', 'Withdraw')
WINDOW account AS (PARTITION BY payer, collector, receiver ORDER BY block_number, log_index)
QUALIFY event_name = 'Thaw'
