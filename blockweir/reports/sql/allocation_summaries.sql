SELECT allocation_id,
       creation.indexer AS indexer,
       creation.deployment_id AS deployment_id,
       coalesce(resized_to, creation.tokens) AS allocated_tokens,
       if(first_close IS NOT NULL, 'Closed', 'Active') AS status,
       first_close AS closed_at_block,
       reward.poi AS poi,
       coalesce(reward.tokens, '0') AS indexing_rewards,
       query_fees_collected,
       updated_block
FROM {{allocation_activity}}
WHERE creation IS NOT NULL
