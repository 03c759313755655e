-- uses: topic_checks
SELECT partition_id, msg_offset, broker_ts,
    accept, content_length, content_type, host, user_agent, stock_name, event_type, query_timestamp
FROM topic_checks
