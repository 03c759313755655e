-- uses: latest_bars
SELECT today.stock_name, today.bar_date, count(*) AS bar_count,
    (today.adjclose - arg_min(past.adjclose, past.bar_date)) / nullif(arg_min(past.adjclose, past.bar_date), 0)
        AS yearly_return,
    avg(past.adjclose) AS mean_price, min(past.adjclose) AS min_price, max(past.adjclose) AS max_price,
    stddev_pop(past.adjclose) AS stddev_price
FROM latest_bars today
JOIN latest_bars past ON past.stock_name = today.stock_name AND today.bar_date - past.bar_date BETWEEN 0 AND 364
WHERE isfinite(today.adjclose) AND isfinite(past.adjclose)
GROUP BY today.stock_name, today.bar_date, today.adjclose
