-- uses: dated_checks, dated_trades
WITH counted AS (
    SELECT DISTINCT stock_name, query_timestamp,
        count(*) OVER (PARTITION BY stock_name ORDER BY query_timestamp) AS so_far
    FROM dated_checks
)
SELECT t.stock_name, t.event_type, t.quantity, t.transaction_timestamp,
    coalesce(latest.so_far, 0) - coalesce(expired.so_far, 0) AS checks_last_hour,
    latest.query_timestamp AS last_check_timestamp
FROM dated_trades t
ASOF LEFT JOIN counted latest
    ON latest.stock_name = t.stock_name AND latest.query_timestamp < t.transaction_timestamp
ASOF LEFT JOIN counted expired
    ON expired.stock_name = t.stock_name AND expired.query_timestamp < t.transaction_timestamp - 3600000
