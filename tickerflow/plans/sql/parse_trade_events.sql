-- uses: topic_trades
SELECT partition_id, msg_offset, broker_ts,
    accept, content_length, content_type, host, user_agent, stock_name,
    quantity, price, event_type, transaction_amount, transaction_timestamp
FROM topic_trades
