-- uses: dated_trades
SELECT *, shares_bought - shares_sold AS net_shares,
    sum(shares_bought - shares_sold)
        OVER (PARTITION BY stock_name ORDER BY trade_day RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS net_shares_7d
FROM (
    SELECT stock_name, trade_day,
        count(*) FILTER (is_buy) AS buys,
        count(*) FILTER (is_sell) AS sells,
        coalesce(sum(quantity) FILTER (is_buy), 0)::BIGINT AS shares_bought,
        coalesce(sum(quantity) FILTER (is_sell), 0)::BIGINT AS shares_sold,
        coalesce(sum(transaction_amount) FILTER (is_buy AND isfinite(transaction_amount)), 0) AS amount_bought,
        coalesce(sum(transaction_amount) FILTER (is_sell AND isfinite(transaction_amount)), 0) AS amount_sold
    FROM dated_trades
    WHERE is_buy OR is_sell
    GROUP BY ALL
)
