-- The queue with each entry's past fees: an entry that once earned fees has had real consumers.
CREATE VIEW queue_with_fees AS
SELECT deployment_id,
       net_signal,
       coalesce(fee_count, 0) AS fee_count,
       coalesce(fees_collected, 0) AS fees_collected,
       last_fee_block
FROM port_queue
LEFT JOIN deployment_fees USING (deployment_id);
