-- uses: requests_at_arrival
SELECT request_id, stock_name, kind AS side, quantity, fetch_id,
    if(kind = 'buy', buy_price, sell_price) AS price, price * quantity AS transaction_amount
FROM requests_at_arrival
WHERE kind IN ('buy', 'sell')
