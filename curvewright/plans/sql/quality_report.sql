-- uses: load_series as series_values, feed_panel as unfilled, quality_measures
SELECT * FROM quality_measures
