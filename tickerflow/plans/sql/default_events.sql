-- uses: routed_requests
SELECT request_id, 'default_call' AS topic, 'default instructions' AS event_type,
    accept, content_length, content_type, host, user_agent
FROM routed_requests
WHERE kind = 'default'
