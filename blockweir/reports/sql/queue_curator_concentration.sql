WITH holdings AS (
    SELECT deployment_id, curator, net_signal::HUGEINT AS holding
    FROM {{curator_positions}}
    SEMI JOIN {{queued_deployments}} USING (deployment_id)
    WHERE state = 'holding'
),
entries AS (
    SELECT deployment_id,
           count(*) AS holders,
           first(curator ORDER BY holding DESC, curator) AS top_curator,
           max(holding)::VARCHAR AS top_holding,
           max(holding) / sum(holding) AS top_share
    FROM holdings
    GROUP BY deployment_id
)
SELECT *, count(*) OVER (PARTITION BY top_curator) AS top_curator_entries
FROM entries
