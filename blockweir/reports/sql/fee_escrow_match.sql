WITH charged AS (
    SELECT block_number, tx_hash, payer, service_provider AS indexer, tokens_collected AS amount,
           log_index AS fee_log_index,
           row_number() OVER (PARTITION BY block_number, tx_hash, payer, indexer, amount ORDER BY log_index) AS nth
    FROM fee_events
),
paid AS (
    SELECT block_number, tx_hash, payer, receiver AS indexer, tokens AS amount,
           log_index AS escrow_log_index,
           row_number() OVER (PARTITION BY block_number, tx_hash, payer, indexer, amount ORDER BY log_index) AS nth
    FROM escrow_events
    WHERE event_name = 'EscrowCollected'
)
SELECT * EXCLUDE (nth),
       if(escrow_log_index IS NULL, 'fee_only', if(fee_log_index IS NULL, 'escrow_only', 'matched')) AS status
FROM charged
FULL JOIN paid USING (block_number, tx_hash, payer, indexer, amount, nth)
