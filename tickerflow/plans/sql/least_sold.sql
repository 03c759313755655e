-- uses: sided_trades
SELECT stock_name,
    sum(quantity)::BIGINT AS total_quantity_sold,
    avg(price / nullif(quantity, 0)) AS avg_price_per_stock
FROM sided_trades
WHERE side = 'sell'
GROUP BY ALL
ORDER BY total_quantity_sold ASC NULLS LAST, stock_name NULLS LAST
LIMIT 5
