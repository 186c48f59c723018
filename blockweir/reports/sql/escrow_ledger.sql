SELECT format('{}-{}', tx_hash, log_index) AS id,
       event_name AS type,
       payer,
       receiver,
       collector,
       tokens AS amount,
       NULL::VARCHAR AS allocation_id,
       block_timestamp AS timestamp,
       block_number
FROM escrow_events
