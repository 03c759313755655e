-- uses: listed_bars
SELECT * EXCLUDE (is_latest, is_whole_date) FROM listed_bars
