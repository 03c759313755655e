-- uses: dated_checks
SELECT stock_name, check_day, checks, earlier_checks / 14 AS baseline
FROM (
    SELECT *,
        coalesce(sum(checks) OVER (
            PARTITION BY stock_name ORDER BY check_day
            RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        ), 0) AS earlier_checks
    FROM (SELECT stock_name, check_day, count(*) AS checks FROM dated_checks GROUP BY ALL)
)
WHERE checks >= 5 AND 14 * checks > 3 * earlier_checks
    AND check_day >= (SELECT min(check_day) + 14 FROM dated_checks)
