-- uses: latest_bars
SELECT stock_name, min(bar_date) AS first_date, max(bar_date) AS last_date, count(*) AS bar_count,
    (arg_max(adjclose, bar_date) - arg_min(adjclose, bar_date)) / nullif(arg_min(adjclose, bar_date), 0)
        AS yearly_return,
    avg(adjclose) AS mean_price, min(adjclose) AS min_price, max(adjclose) AS max_price,
    stddev_pop(adjclose) AS stddev_price
FROM latest_bars
WHERE isfinite(adjclose) AND DATE '2024-05-31' - bar_date BETWEEN 0 AND 364
GROUP BY ALL
