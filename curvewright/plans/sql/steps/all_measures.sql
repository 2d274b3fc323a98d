-- uses: curve_measures, fx_measures, rolling_correlations
SELECT *
FROM panel
JOIN curve_measures USING (market_id, obs_date)
JOIN (SELECT * EXCLUDE (fx_rate) FROM fx_measures) USING (market_id, obs_date)
JOIN rolling_correlations USING (market_id, obs_date)
