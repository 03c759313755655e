-- uses: sided_trades
SELECT stock_name, price / nullif(quantity, 0) AS price_per_stock
FROM sided_trades
WHERE side = 'buy'
ORDER BY price_per_stock DESC NULLS LAST, stock_name NULLS LAST
LIMIT 5
