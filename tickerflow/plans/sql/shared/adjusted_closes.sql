-- uses: latest_bars
SELECT stock_name, bar_date, adjclose,
    adjclose / lag(adjclose) OVER history - 1 AS daily_return,
    row_number() OVER history AS bar_number
FROM latest_bars
WHERE adjclose > 0 AND isfinite(adjclose)
WINDOW history AS (PARTITION BY stock_name ORDER BY bar_date)
