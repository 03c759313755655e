-- uses: adjusted_closes
SELECT stock_name, bar_date, daily_return FROM adjusted_closes WHERE daily_return IS NOT NULL
