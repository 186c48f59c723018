SELECT 'allocation' AS entity, block_number, log_index, allocation_id AS id, indexer
FROM {{unclosed_creations}}
UNION ALL
SELECT 'dispute', block_number, log_index, dispute_id, indexer
FROM dispute_events
ANTI JOIN {{dispute_endings}} USING (dispute_id)
WHERE event_name LIKE '%DisputeCreated'
