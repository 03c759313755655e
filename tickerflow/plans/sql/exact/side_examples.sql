-- uses: dated_trades, daily_returns
SELECT is_buy::DOUBLE AS bought, 1::DOUBLE AS intercept, daily_return AS prior_return, ln(quantity) AS log_quantity
FROM dated_trades t ASOF JOIN daily_returns r ON r.stock_name = t.stock_name AND bar_date < trade_day
WHERE quantity > 0 AND is_buy <> is_sell
