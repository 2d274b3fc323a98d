-- The panel that a run on each quarter end saw, told apart within the market key.
WITH runs AS (
    SELECT last_day(DATE '2020-03-01' + to_months(3 * n::INTEGER)) AS as_of_date FROM range(18) t(n)
), winners AS (
    SELECT as_of_date, market_id, series_name, obs_date, arg_max(obs_value, record_id) AS x
    FROM runs, observations JOIN series_catalog USING (series_id)
    WHERE obs_value IS NOT NULL AND received_at::DATE <= as_of_date
      AND obs_date BETWEEN as_of_date - 1460 AND as_of_date
    GROUP BY ALL
)
SELECT {'id': market_id, 'run': as_of_date} AS market_id, obs_date,
       max(x) FILTER (isfinite(x) AND series_name = 'yield_2y') AS yield_2y,
       max(x) FILTER (isfinite(x) AND series_name = 'yield_5y') AS yield_5y,
       max(x) FILTER (isfinite(x) AND series_name = 'yield_10y') AS yield_10y,
       max(x) FILTER (isfinite(x) AND series_name = 'yield_30y') AS yield_30y,
       max(x) FILTER (isfinite(x) AND series_name = 'policy_rate') AS policy_rate,
       max(x) FILTER (isfinite(x) AND series_name = 'fx_rate') AS fx_rate
FROM winners
WHERE series_name IN ('yield_2y', 'yield_5y', 'yield_10y', 'yield_30y', 'policy_rate', 'fx_rate')
GROUP BY ALL
