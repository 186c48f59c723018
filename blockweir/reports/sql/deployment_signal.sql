SELECT deployment_id,
       sum(signal_change)::VARCHAR AS net_signal,
       (sum(token_change) FILTER (is_mint))::VARCHAR AS grt_signalled,
       count(DISTINCT curator) FILTER (is_mint) AS curators
FROM {{signed_curation}}
GROUP BY deployment_id
HAVING bool_or(is_mint)
