-- uses: requests_at_arrival
SELECT request_id, stock_name, kind, fetch_id,
    CASE kind WHEN 'buy' THEN buy_price WHEN 'sell' THEN sell_price END AS price,
    price * quantity AS transaction_amount,
    if(kind = 'check', coalesce(bar_count, 0) > 0, price IS NOT NULL) AS published
FROM requests_at_arrival
WHERE kind IN ('check', 'buy', 'sell')
