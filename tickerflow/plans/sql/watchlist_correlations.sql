-- uses: daily_returns
SELECT own.stock_name, peer.stock_name AS peer_name, count(*) AS common_days,
    CASE WHEN count(DISTINCT own.daily_return) > 1 AND count(DISTINCT peer.daily_return) > 1
        THEN corr(own.daily_return, peer.daily_return) END AS correlation,
    CASE WHEN count(DISTINCT own.daily_return) > 1 THEN regr_slope(peer.daily_return, own.daily_return) END AS beta
FROM daily_returns own
JOIN daily_returns peer ON peer.bar_date = own.bar_date AND peer.stock_name <> own.stock_name
WHERE own.stock_name IN (SELECT stock_name FROM watchlist)
GROUP BY ALL
HAVING common_days >= 30
