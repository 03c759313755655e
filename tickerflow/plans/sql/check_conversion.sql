-- uses: dated_checks, dated_trades
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS check_id FROM dated_checks WHERE host IS NOT NULL AND user_agent IS NOT NULL
), followed AS (
    SELECT check_id, c.stock_name, check_day, bool_or(is_buy) AS bought, bool_or(is_sell) AS sold
    FROM numbered c
    LEFT JOIN dated_trades t
        ON t.stock_name = c.stock_name AND t.host = c.host AND t.user_agent = c.user_agent
        AND transaction_timestamp > query_timestamp AND transaction_timestamp - query_timestamp <= 600000
    GROUP BY ALL
)
SELECT stock_name, check_day, count(*) AS checks,
    count(*) FILTER (bought) AS led_to_buy,
    count(*) FILTER (sold) AS led_to_sell,
    count(*) FILTER (bought OR sold) AS led_to_trade,
    led_to_trade / checks AS conversion
FROM followed
GROUP BY stock_name, check_day
