SELECT topic, partition_id, msg_offset, broker_ts,
    lag(broker_ts) OVER (PARTITION BY topic, msg_value ORDER BY broker_ts, partition_id, msg_offset) AS previous_ts
FROM topic_messages
WHERE topic IN ('stock_call', 'stock_operation') AND msg_value IS NOT NULL
QUALIFY epoch_us(broker_ts) - epoch_us(previous_ts) <= 3600000000
