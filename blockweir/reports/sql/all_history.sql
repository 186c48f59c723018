SELECT 'allocation_events' AS history_table, * FROM allocation_events
UNION ALL BY NAME SELECT 'reward_events' AS history_table, * FROM reward_events
UNION ALL BY NAME SELECT 'fee_events' AS history_table, * FROM fee_events
UNION ALL BY NAME SELECT 'curation_events' AS history_table, * FROM curation_events
UNION ALL BY NAME SELECT 'dispute_events' AS history_table, * FROM dispute_events
UNION ALL BY NAME SELECT 'escrow_events' AS history_table, * FROM escrow_events
UNION ALL BY NAME SELECT 'token_transfers' AS history_table, * FROM token_transfers
