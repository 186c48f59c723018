WITH largest AS (SELECT address AS holder FROM {{top_balances}} WHERE holder_rank = 1)
SELECT holder AS address, block_number, log_index, block_timestamp, tx_hash,
       if(from_address = holder, to_address, from_address) AS counterparty,
       (tokens::HUGEINT * ((to_address = holder)::INT - (from_address = holder)::INT))::VARCHAR AS change,
       (sum(change::HUGEINT) OVER (ORDER BY block_number, log_index))::VARCHAR AS balance
FROM token_transfers
JOIN largest ON holder IN (from_address, to_address)
