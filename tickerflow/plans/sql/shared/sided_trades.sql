SELECT 'buy' AS side, * FROM stock_operations WHERE event_type LIKE '%buy%'
UNION ALL
SELECT 'sell' AS side, * FROM stock_operations WHERE event_type LIKE '%sell%'
