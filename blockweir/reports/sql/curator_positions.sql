SELECT curator,
       deployment_id,
       sum(signal_change)::VARCHAR AS net_signal,
       sum(greatest(token_change, 0))::VARCHAR AS tokens_in,
       sum(greatest(-token_change, 0))::VARCHAR AS tokens_out,
       coalesce(sum(curation_tax::HUGEINT) FILTER (is_mint), 0)::VARCHAR AS tax_paid,
       ['overdrawn', 'exited', 'holding'][2 + sign(sum(signal_change))] AS state,
       min(block_number) AS first_block,
       max(block_number) AS last_block
FROM {{signed_curation}}
GROUP BY curator, deployment_id
