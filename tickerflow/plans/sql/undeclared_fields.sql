-- uses: message_bodies
SELECT topic, field_name, json_type,
    field_name IN ('Accept', 'Content-Length', 'Content-Type', 'Host', 'User-Agent', 'stock_name', 'event_type')
        OR if(topic = 'stock_call', field_name = 'query_timestamp',
            field_name IN ('quantity', 'price', 'transaction_amount', 'transaction_timestamp')) AS declared,
    count(*) AS message_count, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM (
    SELECT topic, broker_ts, member.key AS field_name,
        CASE WHEN member.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type
    FROM message_bodies, LATERAL json_each(body) member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY topic, partition_id, msg_offset, member.key)
)
GROUP BY ALL
