WITH epochs AS {{epoch_boundaries}},
entries AS (
    SELECT current_epoch::BIGINT AS epoch, tokens_rewards, tokens_indexer_rewards, tokens_delegation_rewards
    FROM reward_events
    UNION ALL BY NAME
    SELECT epoch, token_change, tokens_collected, tokens_curators
    FROM (FROM fee_events UNION ALL BY NAME FROM {{signed_curation}})
    JOIN epochs ON block_number BETWEEN start_block AND end_block
)
SELECT epoch AS id,
       start_block,
       end_block,
       coalesce(sum(token_change), 0)::VARCHAR AS signalled_tokens,
       coalesce(sum(tokens_rewards::HUGEINT), 0)::VARCHAR AS total_rewards,
       coalesce(sum(tokens_indexer_rewards::HUGEINT), 0)::VARCHAR AS total_indexer_rewards,
       coalesce(sum(tokens_delegation_rewards::HUGEINT), 0)::VARCHAR AS total_delegator_rewards,
       coalesce(sum(tokens_collected::HUGEINT), 0)::VARCHAR AS query_fees_collected,
       coalesce(sum(tokens_curators::HUGEINT), 0)::VARCHAR AS curator_query_fees
FROM epochs
LEFT JOIN entries USING (epoch)
GROUP BY ALL
ORDER BY id
