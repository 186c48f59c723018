-- Two rows per transfer: what its recipient received and what its sender sent.
SELECT seq,
       block_number,
       block_timestamp,
       unnest([to_address, from_address]) AS address,
       unnest([tokens::HUGEINT, 0]) AS received,
       unnest([0, tokens::HUGEINT]) AS sent
FROM token_transfers
