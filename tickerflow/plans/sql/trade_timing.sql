-- uses: dated_trades, adjusted_closes
WITH outcomes AS (
    SELECT t.stock_name, is_buy, is_sell, later.adjclose / own.adjclose - 1 AS later_return
    FROM dated_trades t
    ASOF JOIN adjusted_closes own ON own.stock_name = t.stock_name AND own.bar_date <= trade_day
    JOIN adjusted_closes later ON later.stock_name = own.stock_name AND later.bar_number = own.bar_number + 5
    WHERE is_buy OR is_sell
)
SELECT stock_name, count(*) FILTER (is_buy) AS buys, count(*) FILTER (is_sell) AS sells,
    avg(later_return) FILTER (is_buy) AS return_after_buys,
    avg(later_return) FILTER (is_sell) AS return_after_sells,
    return_after_buys - return_after_sells AS timing_edge
FROM outcomes
GROUP BY stock_name
