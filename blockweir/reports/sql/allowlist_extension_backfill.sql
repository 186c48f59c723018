WITH extended AS (
    SELECT * REPLACE (['Collected'] AS event_names) FROM contract_manifest WHERE contract_alias = 'curation'
)
SELECT block_number, log_index, block_timestamp, tx_hash,
       params['subgraphDeploymentID'] AS deployment_id,
       params['tokens'] AS tokens
FROM (WITH contract_manifest AS (FROM extended) FROM {{triaged_logs}})
WHERE reason IS NULL
