SELECT deployment_id,
       signal.net_signal::HUGEINT AS base_units,
       round_even(signal.net_signal::DOUBLE / 1e18, 0)::BIGINT AS net_signal,
       round_even(signal.grt_signalled::DOUBLE / 1e18, 0)::BIGINT AS grt_signalled,
       curators
FROM {{deployment_signal}} AS signal
ANTI JOIN {{unclosed_creations}} USING (deployment_id)
WHERE signal.net_signal::HUGEINT > 0
