SELECT partition_id, msg_offset,
    try(decode(msg_value)) AS value_text,
    octet_length(msg_value)::INT AS value_bytes,
    make_timestamp(epoch_us(broker_ts))::VARCHAR AS broker_time
FROM topic_messages
WHERE topic = 'stock_operation'
