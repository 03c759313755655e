-- uses: pooled_activity
SELECT grouping(host, iso_weekday, hour_of_day)::INT AS totalled, host, iso_weekday, hour_of_day,
    sum(checks)::BIGINT AS checks, sum(trades)::BIGINT AS trades,
    sum(buys)::BIGINT AS buys, sum(sells)::BIGINT AS sells
FROM (
    SELECT *, epoch_ms(floor(millis)::BIGINT) AS moment,
        isodow(moment)::INT AS iso_weekday, hour(moment)::INT AS hour_of_day
    FROM pooled_activity
    WHERE millis >= 946684800000 AND millis < 4102444800000
)
GROUP BY CUBE (host, iso_weekday, hour_of_day)
HAVING count(*) > 0
