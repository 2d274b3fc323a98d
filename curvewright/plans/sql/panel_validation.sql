-- uses: panel_fx_measures
WITH checks AS (
    SELECT market_id, obs_date, 'yields_positive' AS rule_name,
           unnest([yield_2y, yield_5y, yield_10y, yield_30y]) > 0 AS ok FROM panel
    UNION ALL
    SELECT market_id, obs_date, 'fx_in_range', fx_rate BETWEEN 0.5 AND 1.1 FROM panel
    UNION ALL
    SELECT market_id, obs_date, 'spread_in_range', abs(spread) < 500 FROM signals
    UNION ALL
    SELECT market_id, obs_date, 'returns_small', abs(return_daily) < 0.1 FROM signals
    UNION ALL
    SELECT market_id, obs_date, 'vol_in_range', vol_20d > 1e-9 AND vol_20d < 100 FROM fx_measures
)
SELECT market_id, rule_name, count(ok) AS n_checked, count(*) FILTER (NOT ok) AS n_failed,
       min(obs_date) FILTER (NOT ok) AS first_failure,
       n_failed = 0 OR (rule_name = 'returns_small' AND n_failed * 20 < n_checked) AS passed
FROM checks
GROUP BY market_id, rule_name
