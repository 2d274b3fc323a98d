-- uses: clean_observations
-- The panels of two runs a week apart, told apart within the market key.
WITH winners AS (
    SELECT {'id': market_id, 'run': as_of} AS market_id, obs_date, series_name,
           arg_max_null(obs_value, (payload_id, pos)) AS x
    FROM (VALUES (DATE '2024-06-23'), (DATE '2024-06-30')) runs(as_of), clean_observations
    JOIN reply_outcomes USING (payload_id, series_id)
    JOIN series_catalog USING (series_id)
    WHERE verdict IN ('ok', 'not_finite') AND fetched_at::DATE <= as_of
      AND obs_date BETWEEN as_of - 1460 AND as_of
      AND series_name IN ('yield_2y', 'yield_5y', 'yield_10y', 'yield_30y', 'policy_rate', 'fx_rate')
    GROUP BY ALL
)
FROM winners
PIVOT (max(x) FOR series_name IN (yield_2y, yield_5y, yield_10y, yield_30y, policy_rate, fx_rate))
