-- uses: topic_trades
WITH positions AS (
    SELECT DISTINCT stock_name, broker_ts,
        sum(quantity * ((event_type LIKE '%buy%')::BIGINT - (event_type LIKE '%sell%')::BIGINT))
            OVER (PARTITION BY stock_name ORDER BY broker_ts)::BIGINT AS net_shares
    FROM topic_trades
    WHERE stock_name IS NOT NULL AND quantity IS NOT NULL
)
SELECT stock_name, broker_ts,
    lag(net_shares) OVER (PARTITION BY stock_name ORDER BY broker_ts) AS previous_net_shares, net_shares
FROM positions
WHERE net_shares <> 0
QUALIFY sign(net_shares) <> sign(previous_net_shares)
