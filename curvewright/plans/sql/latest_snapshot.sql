-- uses: clean_panel
SELECT * FROM clean_panel QUALIFY obs_date = max(obs_date) OVER (PARTITION BY market_id)
