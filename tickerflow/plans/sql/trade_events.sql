-- uses: served_requests
SELECT request_id, accept, content_length, content_type, host, user_agent, stock_name, quantity, price,
    kind || '_' || stock_name AS event_type, price * quantity AS transaction_amount, millis AS transaction_timestamp
FROM served_requests
WHERE price IS NOT NULL
