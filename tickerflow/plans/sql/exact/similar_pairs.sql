-- uses: daily_returns
WITH units AS (
    SELECT stock_name, bar_date,
        daily_return / nullif(sqrt(sum(daily_return * daily_return) OVER (PARTITION BY stock_name)), 0) AS x
    FROM daily_returns
)
SELECT own.stock_name, peer.stock_name AS peer_name, sum(own.x * peer.x) AS similarity,
    row_number() OVER (PARTITION BY own.stock_name ORDER BY round(similarity, 12) DESC, peer_name) AS place
FROM units own JOIN units peer ON peer.bar_date = own.bar_date AND peer.stock_name <> own.stock_name
GROUP BY own.stock_name, peer_name
HAVING similarity >= 0.5
