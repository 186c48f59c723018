-- The exact counts behind the estimates of active accounts.
WITH activity (role, account, seconds) AS (
    SELECT 'curator', curator, block_timestamp FROM curation_events
    UNION ALL SELECT 'indexer', indexer, block_timestamp FROM allocation_events
    UNION ALL SELECT 'payer', payer, block_timestamp FROM escrow_events
    UNION ALL SELECT 'holder', address, block_timestamp FROM {{transfer_legs}} WHERE address <> '0x' || repeat('0', 40)
)
SELECT role, coalesce(month, 'all') AS period, count(DISTINCT account) AS accounts
FROM (SELECT *, strftime(make_timestamp(seconds * 1000000), '%Y-%m') AS month FROM activity)
GROUP BY role, ROLLUP (month)
