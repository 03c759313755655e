-- uses: topic_checks
SELECT stock_name, to_timestamp(quarter * 900) AS window_start, to_timestamp(quarter * 900 + 3600) AS window_end,
    count(*) AS checks
FROM (SELECT stock_name, epoch_ms(broker_ts) // 900000 - unnest([0, 1, 2, 3]) AS quarter FROM topic_checks)
WHERE stock_name IS NOT NULL
GROUP BY ALL
