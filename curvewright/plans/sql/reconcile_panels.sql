-- uses: label_series, load_series
WITH sides AS (
    SELECT market_id, series_name, obs_date, ours.obs_value AS ours, theirs.obs_value AS theirs
    FROM (FROM label_series WHERE obs_date BETWEEN '2020-01-01' AND '2024-06-30') AS ours
    FULL JOIN (FROM load_series JOIN series_catalog USING (series_id)) AS theirs
         USING (market_id, series_name, obs_date)
    WHERE series_name IN
          ('yield_2y', 'yield_5y', 'yield_10y', 'yield_30y', 'policy_rate', 'fx_rate')
), judged AS (
    SELECT *, dense_rank() OVER (PARTITION BY market_id ORDER BY obs_date) AS row_no,
           CASE WHEN ours <> theirs THEN 'differs'
                WHEN ours IS NOT NULL AND theirs IS NULL THEN 'log_only'
                WHEN ours IS NULL AND theirs IS NOT NULL THEN 'provider_only' END AS break_kind
    FROM sides
), islands AS (
    SELECT *, row_no - row_number() OVER (
               PARTITION BY market_id, series_name, break_kind ORDER BY obs_date) AS island
    FROM judged
    WHERE break_kind IS NOT NULL
)
SELECT market_id, series_name, min(obs_date) AS start_date, max(obs_date) AS end_date, break_kind,
       count(*) AS n_rows, max(abs(ours - theirs)) AS max_difference
FROM islands
GROUP BY market_id, series_name, break_kind, island
