-- uses: sided_trades
SELECT stock_name, side,
    count(*) AS trade_count,
    sum(quantity)::BIGINT AS total_quantity,
    sum(transaction_amount) AS total_amount,
    avg(price / nullif(quantity, 0)) AS avg_price_per_stock,
    avg(price) AS avg_quoted_price,
    sum(price * quantity) FILTER (quantity > 0) / sum(quantity) FILTER (quantity > 0 AND price IS NOT NULL)
        AS weighted_price
FROM sided_trades
GROUP BY ALL
