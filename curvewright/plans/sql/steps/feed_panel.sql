SELECT market_id, obs_date,
       max(obs_value) FILTER (series_name = 'yield_2y') AS yield_2y,
       max(obs_value) FILTER (series_name = 'yield_5y') AS yield_5y,
       max(obs_value) FILTER (series_name = 'yield_10y') AS yield_10y,
       max(obs_value) FILTER (series_name = 'yield_30y') AS yield_30y,
       max(obs_value) FILTER (series_name = 'policy_rate') AS policy_rate,
       max(obs_value) FILTER (series_name = 'fx_rate') AS fx_rate
FROM series_values JOIN series_catalog USING (series_id)
WHERE series_name IN ('yield_2y', 'yield_5y', 'yield_10y', 'yield_30y', 'policy_rate', 'fx_rate')
GROUP BY ALL
