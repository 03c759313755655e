-- uses: dated_trades, latest_bars
WITH changes AS (
    SELECT stock_name, trade_day AS value_day, sum(net) AS net FROM dated_trades WHERE is_buy OR is_sell GROUP BY ALL
), calendar AS (
    SELECT stock_name, unnest(generate_series(min(value_day), DATE '2024-05-31', INTERVAL 1 DAY))::DATE AS value_day
    FROM changes
    GROUP BY stock_name
), holdings AS (
    SELECT stock_name, value_day, sum(net) OVER (PARTITION BY stock_name ORDER BY value_day)::BIGINT AS net_shares
    FROM calendar LEFT JOIN changes USING (stock_name, value_day)
)
SELECT holdings.*, close_price, net_shares * close_price AS holdings_value
FROM holdings
ASOF LEFT JOIN (SELECT * FROM latest_bars WHERE close_price IS NOT NULL) bars
    ON bars.stock_name = holdings.stock_name AND bar_date <= value_day
