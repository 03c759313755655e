-- uses: topic_checks, topic_trades
SELECT t.partition_id AS trade_partition, t.msg_offset AS trade_offset,
    c.partition_id AS check_partition, c.msg_offset AS check_offset,
    t.stock_name, t.broker_ts AS trade_ts, c.broker_ts AS check_ts
FROM topic_trades t
LEFT JOIN topic_checks c
    ON c.stock_name = t.stock_name AND c.host = t.host AND c.user_agent = t.user_agent
    AND epoch_us(t.broker_ts) - epoch_us(c.broker_ts) BETWEEN 0 AND 600000000
