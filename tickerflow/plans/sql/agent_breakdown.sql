-- uses: pooled_activity
SELECT product, sum(checks)::BIGINT AS checks, sum(trades)::BIGINT AS trades,
    count(DISTINCT user_agent) AS agent_count,
    count(DISTINCT stock_name) AS ticker_count,
    count(*) / (SELECT count(*) FROM pooled_activity) AS traffic_share
FROM (
    SELECT *,
        trim(split_part(user_agent, '/', 1), ' ') AS name,
        coalesce(nullif(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), '(none)')
            AS product
    FROM pooled_activity
)
GROUP BY product
