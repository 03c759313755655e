-- uses: adjusted_closes
WITH RECURSIVE smoothed AS (
    SELECT stock_name, bar_number, bar_date, adjclose AS ema_fast, adjclose AS ema_slow
    FROM adjusted_closes
    WHERE bar_number = 1
    UNION ALL
    SELECT bar.stock_name, bar.bar_number, bar.bar_date,
        2 / 13 * adjclose + (1 - 2 / 13) * ema_fast, 2 / 27 * adjclose + (1 - 2 / 27) * ema_slow
    FROM smoothed
    JOIN adjusted_closes bar ON bar.stock_name = smoothed.stock_name AND bar.bar_number = smoothed.bar_number + 1
)
SELECT stock_name, bar_date, ema_fast, ema_slow,
    CASE WHEN ema_fast > 1.001 * ema_slow THEN 'up' WHEN ema_fast < 0.999 * ema_slow THEN 'down' ELSE 'flat' END
        AS trend
FROM smoothed
