-- uses: fetch_figures
SELECT * FROM fetch_figures WHERE is_latest
