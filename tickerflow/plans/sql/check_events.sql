-- uses: served_requests
SELECT request_id, accept, content_length, content_type, host, user_agent, stock_name,
    'check_stock_' || stock_name AS event_type, millis AS query_timestamp
FROM served_requests
WHERE kind = 'check' AND reason IS NULL
