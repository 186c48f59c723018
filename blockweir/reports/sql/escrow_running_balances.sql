SELECT block_number,
       log_index,
       payer,
       collector,
       receiver,
       event_name,
       (
           sum(tokens::HUGEINT * if(event_name = 'Deposit', 1, if(event_name LIKE '%Thaw', 0, -1)))
           OVER account
       )::VARCHAR AS balance,
       coalesce(
           last(if(event_name = 'Thaw', tokens, if(event_name IN ('CancelThaw', 'Withdraw'), '0', NULL)) IGNORE NULLS)
           OVER account,
           '0'
       ) AS thawing
FROM escrow_events
WINDOW account AS (PARTITION BY payer, collector, receiver ORDER BY block_number, log_index)
