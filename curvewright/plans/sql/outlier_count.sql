-- uses: clean_panel as unfilled, quality_measures
SELECT market_id, series_name, outliers FROM quality_measures
