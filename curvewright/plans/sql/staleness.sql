-- uses: clean_panel as unfilled, scored_cells
SELECT market_id, series_name,
       DATE '2024-06-30' - max(obs_date) FILTER (x IS NOT NULL AND obs_date <= '2024-06-30')
           AS days_stale
FROM scored_cells
GROUP BY ALL
