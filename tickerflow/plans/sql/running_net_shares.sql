-- uses: dated_trades
SELECT stock_name, transaction_timestamp, sum(net)::BIGINT AS net_change,
    sum(sum(net)) OVER (PARTITION BY stock_name ORDER BY transaction_timestamp)::BIGINT AS net_shares
FROM dated_trades
WHERE is_buy OR is_sell
GROUP BY stock_name, transaction_timestamp
