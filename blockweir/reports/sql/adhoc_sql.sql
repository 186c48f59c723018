SELECT deployment_id,
       net_signal,
       count(seq) AS fee_count,
       coalesce(sum(tokens_collected::HUGEINT), 0)::VARCHAR AS fees_collected,
       max(block_number) AS last_fee_block
FROM {{queued_deployments}}
LEFT JOIN fee_events USING (deployment_id)
GROUP BY deployment_id, net_signal
