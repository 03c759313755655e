-- uses: dated_trades
SELECT stock_name, trade_day FROM dated_trades
