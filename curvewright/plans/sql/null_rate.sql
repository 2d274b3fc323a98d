-- uses: clean_panel as unfilled, quality_measures
SELECT market_id, series_name, null_pct FROM quality_measures
