SELECT * EXCLUDE (document), CASE WHEN json_type(document) = 'OBJECT' THEN document::JSON END AS body
FROM (
    SELECT *, CASE WHEN json_valid(try(decode(msg_value))) THEN try(decode(msg_value)) END AS document
    FROM topic_messages
    WHERE topic IN ('stock_call', 'stock_operation')
)
