SELECT address, (row_number() OVER (ORDER BY balance::HUGEINT DESC, address))::INTEGER AS holder_rank, balance
FROM {{holder_balances}}
QUALIFY holder_rank <= 100
