-- uses: timed_messages
WITH lags AS (
    SELECT topic, make_timestamp(epoch_us(broker_ts))::DATE AS broker_day,
        epoch_us(broker_ts) // 1000 - floor(millis)::BIGINT AS lag_ms
    FROM timed_messages
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY topic, broker_day ORDER BY lag_ms) AS not_above,
        count(*) OVER (PARTITION BY topic, broker_day) AS message_count
    FROM lags
)
SELECT topic, broker_day, message_count,
    count(*) FILTER (lag_ms > 20000) AS late_count,
    count(*) FILTER (lag_ms < 0) AS early_count,
    min(lag_ms) FILTER (100 * not_above >= 50 * message_count) AS median_lag_ms,
    min(lag_ms) FILTER (100 * not_above >= 99 * message_count) AS p99_lag_ms,
    max(lag_ms) AS max_lag_ms
FROM ranked
GROUP BY ALL
