-- uses: clean_panel
SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY obs_date) AS row_no FROM clean_panel
