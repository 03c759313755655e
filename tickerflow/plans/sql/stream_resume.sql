-- uses: judged_messages
WITH kept AS (
    SELECT topic,
        count(broker_ts) FILTER (broker_ts < TIMESTAMPTZ '2024-06-08 00:00:00+00') AS early,
        count(broker_ts) AS total
    FROM (VALUES ('stock_call'), ('stock_operation')) topics (topic)
    LEFT JOIN (SELECT * FROM judged_messages WHERE outcome = 'kept') USING (topic)
    GROUP BY ALL
)
SELECT unnest([1, 2, 3]) AS run_number, topic,
    unnest([early, total, total]) AS rows_total,
    unnest([early, total - early, 0]) AS rows_added
FROM kept
