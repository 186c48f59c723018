-- The accepted logs that belong in a history table, with its columns, and whether they lie above its last block.
WITH accepted AS (
    SELECT *,
           CASE
               WHEN table_name LIKE 'subgraph_service__allocation%' THEN 'allocation_events'
               WHEN table_name = 'subgraph_service__indexing_rewards_collected' THEN 'reward_events'
               WHEN table_name = 'subgraph_service__query_fees_collected' THEN 'fee_events'
               WHEN table_name LIKE 'curation%' THEN 'curation_events'
               WHEN table_name LIKE 'disputes%' THEN 'dispute_events'
               WHEN table_name LIKE 'escrow%' THEN 'escrow_events'
               WHEN table_name = 'token__transfer' THEN 'token_transfers'
           END AS history_table
    FROM {{triaged_logs}}
    WHERE reason IS NULL
),
sealed AS (SELECT history_table, max(block_number) AS sealed_block FROM {{all_history}} GROUP BY history_table)
SELECT history_table, block_number, log_index, event_name, tx_hash, block_timestamp, args,
       block_number > coalesce(sealed_block, -1) AS is_tip,
       coalesce(params['subgraphDeploymentId'], params['subgraphDeploymentID']) AS deployment_id,
       coalesce(params['tokens'], params['newTokens'], params['tokensThawing'], params['value']) AS tokens,
       params['allocationId'] AS allocation_id,
       params['indexer'] AS indexer,
       params['poi'] AS poi,
       params['tokensRewards'] AS tokens_rewards,
       params['tokensCollected'] AS tokens_collected,
       params['tokensCurators'] AS tokens_curators,
       params['tokensIndexerRewards'] AS tokens_indexer_rewards,
       params['tokensDelegationRewards'] AS tokens_delegation_rewards,
       params['currentEpoch'] AS current_epoch,
       params['forceClosed'] AS force_closed,
       params['disputeId'] AS dispute_id,
       params['fisherman'] AS fisherman,
       params['stakeSnapshot'] AS stake_snapshot,
       params['curator'] AS curator,
       params['signal'] AS signal,
       params['payer'] AS payer,
       params['collector'] AS collector,
       params['receiver'] AS receiver
FROM accepted
LEFT JOIN sealed USING (history_table)
WHERE history_table IS NOT NULL
