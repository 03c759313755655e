-- uses: adjusted_closes, daily_returns
WITH RECURSIVE links AS (
    SELECT own.stock_name, peer.stock_name AS peer_name
    FROM daily_returns own
    JOIN daily_returns peer ON peer.bar_date = own.bar_date AND peer.stock_name <> own.stock_name
    GROUP BY ALL
    HAVING count(*) >= 30
        AND min(own.daily_return) < max(own.daily_return)
        AND min(peer.daily_return) < max(peer.daily_return)
        AND corr(own.daily_return, peer.daily_return) >= 0.8
), reachable AS (
    SELECT DISTINCT stock_name, stock_name AS member FROM adjusted_closes
    UNION
    SELECT reachable.stock_name, peer_name FROM reachable JOIN links ON links.stock_name = member
)
SELECT stock_name, min(member) AS group_name, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.stock_name = reachable.stock_name) AS link_count
FROM reachable
GROUP BY stock_name
