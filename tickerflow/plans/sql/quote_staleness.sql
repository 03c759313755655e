-- uses: requests_at_arrival
SELECT stock_name, count(*) AS trades,
    count(*) FILTER (fetched_at IS NULL) AS unfetched_trades,
    count(*) FILTER (age > 60) AS stale_trades,
    avg(age) AS mean_age_minutes,
    max(age) AS max_age_minutes
FROM (SELECT *, (epoch_us(request_ts) - epoch_us(fetched_at)) / 60000000 AS age FROM requests_at_arrival)
WHERE kind IN ('buy', 'sell')
GROUP BY ALL
