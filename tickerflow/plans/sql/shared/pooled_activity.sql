SELECT host, user_agent, stock_name, query_timestamp AS millis, 1 AS checks, 0 AS trades, 0 AS buys, 0 AS sells
FROM stock_calls
UNION ALL
SELECT host, user_agent, stock_name, transaction_timestamp, 0, 1,
    coalesce(event_type LIKE '%buy%', false)::INT, coalesce(event_type LIKE '%sell%', false)::INT
FROM stock_operations
