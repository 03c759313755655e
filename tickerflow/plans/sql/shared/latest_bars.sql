SELECT * FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY stock_name, bar_date ORDER BY fetched_at DESC) = 1
