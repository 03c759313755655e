-- uses: sided_trades
SELECT * EXCLUDE (side), price / nullif(quantity, 0) AS price_per_stock FROM sided_trades WHERE side = 'buy'
