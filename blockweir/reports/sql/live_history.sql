SELECT *, 'sealed' AS tier FROM {{all_history}}
UNION ALL BY NAME
SELECT *, 'hot' AS tier FROM {{logged_history}} WHERE is_tip
