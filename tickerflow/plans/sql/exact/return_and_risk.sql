-- uses: daily_returns
SELECT stock_name, avg(daily_return) AS mean_return, stddev_pop(daily_return) AS volatility
FROM daily_returns
GROUP BY ALL
HAVING count(*) >= 20
