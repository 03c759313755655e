-- uses: topic_trades
WITH gaps AS (
    SELECT *, epoch_us(broker_ts) - epoch_us(lag(broker_ts) OVER (PARTITION BY stock_name ORDER BY broker_ts)) AS gap
    FROM topic_trades
    WHERE stock_name IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (gap > 300000000) OVER (PARTITION BY stock_name ORDER BY broker_ts) AS run FROM gaps
)
SELECT stock_name, min(broker_ts) AS first_ts, max(broker_ts) AS last_ts, count(*) AS trade_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM runs
GROUP BY stock_name, run
HAVING trade_count >= 3
