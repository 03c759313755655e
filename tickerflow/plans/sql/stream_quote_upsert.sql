-- uses: fetch_figures
SELECT stock_name, count(*) OVER (PARTITION BY stock_name) AS fetch_count,
    fetch_id, fetched_at, buy_price, sell_price, yearly_return
FROM fetch_figures
QUALIFY is_latest
