-- uses: listed_bars
SELECT stock_name, bar_date, open_price, close_price, adjclose, fetched_at,
    CASE WHEN fetch_id IS NULL THEN 'kept'
        WHEN bool_or(fetch_id IS NULL) OVER (PARTITION BY stock_name, bar_date) THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM (
    SELECT * FROM daily_bars
    UNION ALL BY NAME
    SELECT *, make_timestamp(epoch_us(bar_ts))::DATE AS bar_date
    FROM listed_bars
    WHERE bar_ts IS NOT NULL AND is_whole_date AND adjclose IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY stock_name, bar_date ORDER BY fetched_at DESC, fetch_id DESC NULLS LAST, pos
) = 1
