WITH declared AS (
    SELECT table_name, event_name, inputs FROM {{allowlisted_events}} JOIN abi_events USING (contract_alias, event_name)
),
sealed AS (
    SELECT table_name, block_number, log_index, block_timestamp, tx_hash, inputs, to_json(history) AS stored
    FROM {{all_history}} AS history
    JOIN declared USING (event_name)
)
SELECT table_name, block_number, log_index, block_timestamp, tx_hash,
       array_to_string([
           p.param_name || '=' || coalesce(json_extract_string(
               stored,
               CASE
                   WHEN lower(p.param_name) = 'subgraphdeploymentid' THEN 'deployment_id'
                   WHEN p.param_name IN ('newTokens', 'tokensThawing', 'value') THEN 'tokens'
                   WHEN p.param_name = 'disputeId1' THEN 'dispute_id'
                   WHEN p.param_name = 'disputeId2' THEN 'linked_dispute_id'
                   WHEN p.param_name = 'blockNumber' THEN 'disputed_block'
                   WHEN p.param_name IN ('from', 'to') THEN p.param_name || '_address'
                   ELSE lower(regexp_replace(p.param_name, '([A-Z])', '_\1', 'g'))
               END
           ), '')
           FOR p IN inputs
       ], ',') AS params
FROM sealed
UNION ALL
SELECT table_name, block_number, log_index, block_timestamp, tx_hash,
       array_to_string([p.param_name || '=' || params[p.param_name] FOR p IN inputs], ',')
FROM {{triaged_logs}}
ANTI JOIN (FROM {{logged_history}} WHERE NOT is_tip) USING (block_number, log_index)
WHERE reason IS NULL
