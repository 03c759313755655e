-- uses: served_requests
SELECT request_id, if(kind = 'buy', 'bought_', 'sold_') || segments[4] || '_' || stock_name AS receipt
FROM served_requests
WHERE price IS NOT NULL
