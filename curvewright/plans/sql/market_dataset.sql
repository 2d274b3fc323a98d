-- uses: load_series as series_values, feed_panel as unfilled, filled_panel
SELECT * FROM filled_panel
