-- uses: dated_trades, daily_returns
WITH flow AS (
    SELECT stock_name, trade_day, count_if(is_buy) / (count_if(is_buy) + count_if(is_sell)) AS buy_share
    FROM dated_trades
    WHERE is_buy OR is_sell
    GROUP BY ALL
)
SELECT flow.stock_name, count(*) AS day_count,
    CASE WHEN count(*) >= 3 AND count(DISTINCT buy_share) > 1 AND count(DISTINCT daily_return) > 1
        THEN corr(buy_share, daily_return) END AS correlation
FROM flow ASOF JOIN daily_returns moves ON moves.stock_name = flow.stock_name AND bar_date < trade_day
GROUP BY ALL
