-- uses: current_figures
SELECT stock_name, fetch_id, fetched_at, buy_price, sell_price FROM current_figures
