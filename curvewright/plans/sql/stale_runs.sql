-- uses: clean_panel as unfilled, cells
WITH islands AS (
    SELECT *, obs_date = max(obs_date) OVER (PARTITION BY market_id) AS is_last,
           row_number() OVER (PARTITION BY market_id, series_name ORDER BY obs_date)
           - row_number() OVER (PARTITION BY market_id, series_name, obs_value ORDER BY obs_date)
               AS island
    FROM cells
)
SELECT market_id, series_name, min(obs_date) AS start_date, max(obs_date) AS end_date,
       if(obs_value IS NULL, 'missing', 'unchanged') AS run_kind, count(*) AS n_rows, obs_value,
       bool_or(is_last) AS is_ongoing
FROM islands
WHERE obs_value IS NULL OR series_name <> 'policy_rate'
GROUP BY market_id, series_name, obs_value, island
HAVING count(*) > 5
