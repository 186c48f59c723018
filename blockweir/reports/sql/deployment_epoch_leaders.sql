WITH earnings AS (
    SELECT current_epoch::BIGINT AS epoch,
           deployment_id,
           sum(tokens_rewards::HUGEINT) AS earned,
           count(DISTINCT indexer) AS indexers
    FROM reward_events
    GROUP BY ALL
)
SELECT epoch,
       (row_number() OVER (PARTITION BY epoch ORDER BY earned DESC, deployment_id))::INTEGER AS reward_rank,
       deployment_id,
       earned::VARCHAR AS rewards,
       indexers,
       earned / nullif(sum(earned) OVER (PARTITION BY epoch), 0) AS epoch_share
FROM earnings
QUALIFY reward_rank <= 10
