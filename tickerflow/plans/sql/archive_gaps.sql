-- uses: adjusted_closes
WITH spans AS (SELECT min(bar_date) AS first_day, max(bar_date) AS last_day FROM adjusted_closes GROUP BY stock_name),
trading_days AS (
    SELECT bar_date AS day FROM adjusted_closes
    GROUP BY bar_date
    HAVING 2 * count(*) >= (SELECT count(*) FROM spans WHERE bar_date BETWEEN first_day AND last_day)
), steps AS (
    SELECT stock_name, lag(bar_date) OVER (PARTITION BY stock_name ORDER BY bar_date) AS last_bar_before,
        bar_date AS first_bar_after
    FROM adjusted_closes JOIN trading_days ON day = bar_date
)
SELECT steps.*, count(*)::INT AS missing_days
FROM steps JOIN trading_days ON day > last_bar_before AND day < first_bar_after
GROUP BY ALL
