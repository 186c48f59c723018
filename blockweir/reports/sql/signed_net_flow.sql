SELECT deployment_id,
       sum(greatest(token_change, 0))::VARCHAR AS credits,
       sum(greatest(-token_change, 0))::VARCHAR AS debits,
       sum(token_change)::VARCHAR AS net_tokens
FROM {{signed_curation}}
GROUP BY deployment_id
