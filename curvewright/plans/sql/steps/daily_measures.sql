-- uses: lookback_panel as panel, all_measures
SELECT * FROM all_measures
