-- uses: dated_checks
WITH known AS (SELECT * FROM dated_checks WHERE host IS NOT NULL AND user_agent IS NOT NULL)
SELECT day.stock_name, day.check_day,
    count(*) FILTER (known.check_day = day.check_day) AS checks,
    count(DISTINCT (host, user_agent)) FILTER (known.check_day = day.check_day) AS clients_day,
    count(DISTINCT (host, user_agent)) AS clients_week
FROM (SELECT DISTINCT stock_name, check_day FROM known) day
JOIN known ON known.stock_name = day.stock_name AND day.check_day - known.check_day BETWEEN 0 AND 6
GROUP BY ALL
