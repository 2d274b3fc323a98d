-- The panel of the first load and that of all records, told apart within the market key.
WITH winners AS (
    SELECT stage, series_id, obs_date, arg_max(obs_value, record_id) AS x
    FROM (SELECT *, 'after' AS stage FROM observations
          UNION ALL
          SELECT *, 'before' FROM observations WHERE received_at < TIMESTAMP '2024-06-01')
    WHERE obs_date IS NOT NULL AND obs_value IS NOT NULL
    GROUP BY ALL
)
SELECT {'id': market_id, 'stage': stage} AS market_id, obs_date,
       max(x) FILTER (isfinite(x) AND series_name = 'yield_2y') AS yield_2y,
       max(x) FILTER (isfinite(x) AND series_name = 'yield_5y') AS yield_5y,
       max(x) FILTER (isfinite(x) AND series_name = 'yield_10y') AS yield_10y,
       max(x) FILTER (isfinite(x) AND series_name = 'yield_30y') AS yield_30y,
       max(x) FILTER (isfinite(x) AND series_name = 'policy_rate') AS policy_rate,
       max(x) FILTER (isfinite(x) AND series_name = 'fx_rate') AS fx_rate
FROM winners JOIN series_catalog USING (series_id)
WHERE series_name IN ('yield_2y', 'yield_5y', 'yield_10y', 'yield_30y', 'policy_rate', 'fx_rate')
GROUP BY ALL
