SELECT raised.dispute_id AS id,
       replace(raised.event_name, 'DisputeCreated', '') AS kind,
       raised.indexer,
       raised.fisherman,
       raised.tokens AS deposit,
       if(kind = 'Indexing', raised.allocation_id, NULL) AS allocation_id,
       if(kind = 'Indexing', raised.poi, raised.deployment_id) AS poi,
       raised.stake_snapshot,
       raised.block_number AS created_at_block,
       raised.block_timestamp AS created_at,
       coalesce(replace(ruling.event_name, 'Dispute', ''), 'Undecided') AS status,
       ruling.tokens AS resolution_tokens,
       ruling.block_number AS resolved_at_block,
       ruling.block_timestamp AS resolved_at
FROM dispute_events AS raised
LEFT JOIN dispute_events AS ruling
       ON ruling.dispute_id = raised.dispute_id
      AND ruling.event_name IN ('DisputeAccepted', 'DisputeRejected', 'DisputeDrawn')
WHERE raised.event_name IN ('IndexingDisputeCreated', 'QueryDisputeCreated')
