-- uses: served_requests
SELECT request_id, kind, stock_name, quantity, price, millis, headers
FROM served_requests
WHERE reason IS NULL
