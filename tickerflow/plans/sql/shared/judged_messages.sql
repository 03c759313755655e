-- uses: message_bodies
SELECT *,
    CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN topic = 'stock_call' THEN CASE
            WHEN query_timestamp IS NULL AND json_type(body, '$.query_timestamp') <> 'NULL' THEN 'malformed'
            WHEN event_type IS NULL THEN 'missing_event_type'
            WHEN starts_with(event_type, 'check_stock') THEN 'kept'
            ELSE 'filtered' END
        WHEN price IS NULL AND json_type(body, '$.price') <> 'NULL' THEN 'malformed'
        WHEN quantity IS NULL AND json_type(body, '$.quantity') <> 'NULL' THEN 'malformed'
        WHEN transaction_amount IS NULL AND json_type(body, '$.transaction_amount') <> 'NULL' THEN 'malformed'
        WHEN transaction_timestamp IS NULL AND json_type(body, '$.transaction_timestamp') <> 'NULL'
            THEN 'malformed'
        WHEN price <> 0 THEN 'kept'
        ELSE 'filtered'
    END AS outcome
FROM (
    SELECT *,
        body ->> '$."Accept"' AS accept,
        body ->> '$."Content-Length"' AS content_length,
        body ->> '$."Content-Type"' AS content_type,
        body ->> '$."Host"' AS host,
        body ->> '$."User-Agent"' AS user_agent,
        body ->> '$.stock_name' AS stock_name,
        body ->> '$.event_type' AS event_type,
        CASE WHEN json_type(body, '$.quantity') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(body ->> '$.quantity' AS INT) END AS quantity,
        CASE WHEN json_type(body, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN (body -> '$.price')::DOUBLE END AS price,
        CASE WHEN json_type(body, '$.transaction_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN (body -> '$.transaction_amount')::DOUBLE END AS transaction_amount,
        CASE WHEN json_type(body, '$.transaction_timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN (body -> '$.transaction_timestamp')::DOUBLE END AS transaction_timestamp,
        CASE WHEN json_type(body, '$.query_timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN (body -> '$.query_timestamp')::DOUBLE END AS query_timestamp
    FROM message_bodies
)
