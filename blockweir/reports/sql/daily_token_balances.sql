SELECT address,
       day,
       sum(received)::VARCHAR AS received,
       sum(sent)::VARCHAR AS sent,
       (sum(sum(received - sent)) OVER (PARTITION BY address ORDER BY day))::VARCHAR AS closing_balance
FROM (SELECT *, make_timestamp(block_timestamp * 1000000)::DATE AS day FROM {{transfer_legs}})
WHERE address <> '0x' || repeat('0', 40)
GROUP BY address, day
