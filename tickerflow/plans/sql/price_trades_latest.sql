-- uses: served_requests
SELECT request_id, stock_name, kind AS side, quantity, price, price * quantity AS transaction_amount
FROM served_requests
WHERE kind IN ('buy', 'sell')
