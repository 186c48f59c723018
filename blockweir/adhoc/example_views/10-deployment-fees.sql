-- What consumers have paid to query each deployment. Event tables keep amounts as text, so cast before summing.
CREATE VIEW deployment_fees AS
SELECT deployment_id,
       count(*) AS fee_count,
       sum(CAST(tokens_collected AS DECIMAL(38, 0))) AS fees_collected,
       max(block_number) AS last_fee_block
FROM subgraph_service__query_fees_collected
GROUP BY deployment_id;
