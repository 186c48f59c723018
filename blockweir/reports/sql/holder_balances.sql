SELECT address,
       sum(received - sent)::VARCHAR AS balance,
       count(DISTINCT seq) AS transfers,
       max(block_number) AS last_block
FROM {{transfer_legs}}
WHERE address <> '0x' || repeat('0', 40)
GROUP BY address
