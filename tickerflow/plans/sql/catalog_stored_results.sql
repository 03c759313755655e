-- uses: topic_trades, topic_checks, listed_bars
WITH loads AS (SELECT unnest([1, 2, 3]) AS load_round),
contributions AS (
    SELECT 'stream_trade_trends' AS job_name, broker_ts < TIMESTAMPTZ '2024-06-08 00:00:00+00' AS is_early, stock_name,
        floor(transaction_timestamp / 86400000)::BIGINT AS slot,
        (event_type LIKE '%buy%')::INT + (event_type LIKE '%sell%')::INT AS amount
    FROM topic_trades
    WHERE amount > 0 AND transaction_timestamp >= 946684800000 AND transaction_timestamp < 4102444800000
    UNION ALL
    SELECT 'stream_check_windows', broker_ts < TIMESTAMPTZ '2024-06-08 00:00:00+00', stock_name,
        epoch_ms(broker_ts) // 900000 - unnest([0, 1, 2, 3]), 1
    FROM topic_checks
    UNION ALL
    SELECT 'stream_quote_upsert', fetched_at < TIMESTAMPTZ '2024-06-22 00:00:00+00', stock_name, 0, 1
    FROM price_payloads
), versions AS (
    SELECT *, true AS is_early FROM daily_bars
    UNION ALL BY NAME
    SELECT *, make_timestamp(epoch_us(bar_ts))::DATE AS bar_date,
        fetched_at < TIMESTAMPTZ '2024-06-22 00:00:00+00' AS is_early
    FROM listed_bars
    WHERE bar_ts IS NOT NULL AND is_whole_date AND adjclose IS NOT NULL
), stored AS (
    SELECT load_round, job_name, stock_name, sum(amount) AS amount
    FROM loads JOIN contributions ON is_early OR load_round > 1
    WHERE stock_name IS NOT NULL
    GROUP BY load_round, job_name, stock_name, slot
    UNION ALL
    SELECT load_round, 'bar_archive_upsert', stock_name, (adjclose IS NOT NULL)::INT
    FROM loads JOIN versions ON is_early OR load_round > 1
    QUALIFY row_number() OVER (
        PARTITION BY load_round, stock_name, bar_date ORDER BY fetched_at DESC, fetch_id DESC NULLS LAST, pos
    ) = 1
), jobs AS (
    SELECT unnest(['stream_trade_trends', 'stream_check_windows', 'stream_quote_upsert', 'bar_archive_upsert'])
        AS job_name
)
SELECT load_round, job_name, count(stock_name) AS row_count, count(DISTINCT stock_name) AS ticker_count,
    coalesce(sum(amount), 0)::BIGINT AS total
FROM loads CROSS JOIN jobs LEFT JOIN stored USING (load_round, job_name)
GROUP BY ALL
