-- uses: dated_trades
WITH ranked AS (
    SELECT date_trunc('week', trade_day)::DATE AS week_start, side, stock_name,
        sum(quantity)::BIGINT AS total_quantity,
        (row_number() OVER (PARTITION BY week_start, side ORDER BY total_quantity DESC, stock_name))::INT AS place
    FROM (
        SELECT 'buy' AS side, * FROM dated_trades WHERE is_buy
        UNION ALL
        SELECT 'sell', * FROM dated_trades WHERE is_sell
    )
    WHERE quantity IS NOT NULL
    GROUP BY week_start, side, stock_name
)
SELECT now.week_start, now.side, now.place, now.stock_name, now.total_quantity, earlier.place AS previous_place
FROM ranked now
LEFT JOIN ranked earlier
    ON earlier.week_start = now.week_start - 7 AND earlier.side = now.side AND earlier.stock_name = now.stock_name
WHERE now.place <= 5
