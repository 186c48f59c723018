WITH epochs AS {{epoch_boundaries}},
signalled AS (
    SELECT epoch, deployment_id, sum(signal_change) AS net
    FROM epochs
    JOIN {{signed_curation}} ON block_number <= end_block
    GROUP BY epoch, deployment_id
    HAVING bool_or(is_mint)
),
served AS (
    SELECT DISTINCT epoch, deployment_id, true AS is_served
    FROM epochs
    JOIN {{service_intervals}} ON opened <= end_block
    WHERE closed IS NULL OR closed > end_block
)
SELECT epoch,
       end_block,
       count(net) AS ever_signalled,
       count(*) FILTER (net > 0) AS still_signalled,
       count(is_served) AS with_open_alloc,
       count(*) FILTER (net > 0 AND is_served IS NULL) AS unserved,
       coalesce(sum(net) FILTER (net > 0 AND is_served IS NULL), 0)::VARCHAR AS unserved_signal
FROM epochs
LEFT JOIN (FROM signalled FULL JOIN served USING (epoch, deployment_id)) USING (epoch)
GROUP BY epoch, end_block
