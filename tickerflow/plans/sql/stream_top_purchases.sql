-- uses: topic_trades
SELECT (row_number() OVER (ORDER BY sum(quantity) DESC NULLS LAST, stock_name NULLS LAST))::INT AS place,
    stock_name,
    sum(quantity)::BIGINT AS total_quantity_purchased,
    avg(price / nullif(quantity, 0)) AS avg_price_per_stock
FROM topic_trades
WHERE contains(event_type, 'buy')
GROUP BY stock_name
QUALIFY place <= 5
