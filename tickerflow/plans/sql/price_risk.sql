-- uses: adjusted_closes
WITH peaks AS (
    SELECT *, max(adjclose) OVER (PARTITION BY stock_name ORDER BY bar_date) AS peak FROM adjusted_closes
), stretches AS (
    SELECT *, count_if(adjclose = peak) OVER (PARTITION BY stock_name ORDER BY bar_date) AS stretch FROM peaks
)
SELECT stock_name, count(*) AS bar_count,
    stddev_pop(daily_return) * sqrt(252) AS volatility,
    max((peak - adjclose) / peak) AS max_drawdown,
    max(underwater) AS longest_underwater
FROM (SELECT *, count(*) OVER (PARTITION BY stock_name, stretch) - 1 AS underwater FROM stretches)
GROUP BY ALL
