-- uses: dedupe_last_wins as series_values, feed_panel
SELECT * FROM feed_panel
