-- The payment rows of both indexes, up to the highest block that both have reached.
FROM (
    SELECT true AS is_ours, type AS kind, id, block_number, amount AS tokens FROM {{escrow_ledger}}
    UNION ALL
    SELECT false, entity_type, lower(entity_id), block_number, tokens FROM peer_entities
)
WHERE kind IN ('Deposit', 'Withdraw', 'EscrowCollected')
  AND block_number <= least(
      (SELECT max(block_number) FROM escrow_events), (SELECT max(block_number) FROM peer_entities)
  )
