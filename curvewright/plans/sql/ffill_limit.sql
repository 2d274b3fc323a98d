-- uses: clean_panel as unfilled, cells
WITH counted AS (
    SELECT *, count(obs_value) OVER (PARTITION BY market_id, series_name ORDER BY obs_date) AS seen
    FROM cells
), gaps AS (
    SELECT market_id, series_name, obs_date, seen,
           row_number() OVER (PARTITION BY market_id, series_name, seen ORDER BY obs_date)
               AS gap_position
    FROM counted
    WHERE obs_value IS NULL
)
SELECT market_id, series_name, gaps.obs_date, gap_position,
       if(gap_position <= 5, source.obs_value, NULL) AS filled_value,
       if(gap_position <= 5, source.obs_date, NULL) AS source_date
FROM gaps
LEFT JOIN (FROM counted WHERE obs_value IS NOT NULL) AS source USING (market_id, series_name, seen)
