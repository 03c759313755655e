-- uses: sided_trades
SELECT stock_name, side, list(transaction_amount ORDER BY transaction_amount) AS amounts
FROM sided_trades
WHERE stock_name IS NOT NULL AND isfinite(transaction_amount)
GROUP BY ALL
