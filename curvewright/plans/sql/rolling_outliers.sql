-- uses: clean_panel as unfilled, scored_cells
SELECT market_id, series_name, obs_date, x AS obs_value, was_missing AS was_filled, rolling_mean,
       rolling_std, zscore
FROM scored_cells
WHERE abs(zscore) > 4
