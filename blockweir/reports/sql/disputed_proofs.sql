SELECT raised.block_number,
       raised.log_index,
       raised.dispute_id,
       raised.allocation_id,
       count(*) FILTER (posted.allocation_id = raised.allocation_id) AS claims,
       coalesce(
           sum(posted.tokens_rewards::HUGEINT) FILTER (posted.allocation_id = raised.allocation_id), 0
       )::VARCHAR AS rewards_at_stake,
       min(posted.block_number) FILTER (posted.allocation_id = raised.allocation_id) AS first_claim_block,
       count(DISTINCT posted.allocation_id) AS proof_allocations
FROM dispute_events AS raised
LEFT JOIN reward_events AS posted USING (poi)
WHERE raised.event_name = 'IndexingDisputeCreated'
GROUP BY ALL
