-- uses: pooled_activity
WITH gaps AS (
    SELECT *, millis - lag(millis) OVER (PARTITION BY host, user_agent ORDER BY millis) AS gap
    FROM pooled_activity
    WHERE host IS NOT NULL AND user_agent IS NOT NULL AND millis >= 946684800000 AND millis < 4102444800000
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY host, user_agent ORDER BY millis) AS visit FROM gaps
)
SELECT host, user_agent, min(millis) AS start_ms, max(millis) AS end_ms,
    sum(checks)::BIGINT AS checks, sum(trades)::BIGINT AS trades,
    sum(buys)::BIGINT AS buys, sum(sells)::BIGINT AS sells,
    count(DISTINCT stock_name) AS ticker_count
FROM numbered
GROUP BY host, user_agent, visit
