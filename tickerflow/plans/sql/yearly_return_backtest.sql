-- uses: adjusted_closes
WITH months AS (
    SELECT stock_name, date_trunc('month', bar_date)::DATE AS month, adjclose AS price,
        adjclose / first(adjclose) OVER (
            PARTITION BY stock_name ORDER BY bar_date RANGE INTERVAL 364 DAYS PRECEDING
        ) AS yearly_ratio
    FROM adjusted_closes
    QUALIFY bar_date = max(bar_date) OVER (PARTITION BY stock_name, date_trunc('month', bar_date))
), held AS (
    SELECT (earlier.month + INTERVAL 1 MONTH)::DATE AS hold_month,
        ntile(5) OVER (PARTITION BY earlier.month ORDER BY earlier.yearly_ratio, earlier.stock_name)::INT AS band,
        coalesce(later.price / earlier.price, 1) AS own_growth
    FROM months earlier
    LEFT JOIN months later ON later.stock_name = earlier.stock_name AND later.month = earlier.month + INTERVAL 1 MONTH
)
SELECT hold_month, band, count(*) AS ticker_count, avg(own_growth) AS growth,
    product(avg(own_growth)) OVER (PARTITION BY band ORDER BY hold_month) AS wealth
FROM held
WHERE hold_month IN (SELECT month FROM months)
GROUP BY hold_month, band
