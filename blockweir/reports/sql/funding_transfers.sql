SELECT *
FROM token_transfers
WHERE tokens::HUGEINT > 0 AND '0x' || repeat('0', 40) NOT IN (from_address, to_address)
