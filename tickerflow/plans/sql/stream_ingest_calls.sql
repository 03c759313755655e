-- uses: topic_checks
SELECT accept, content_length, content_type, host, user_agent, stock_name, event_type, query_timestamp
FROM topic_checks
