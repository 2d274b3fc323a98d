-- uses: panel_fx_measures
SELECT market_id, obs_date, vol_20d, quantile_cont(vol_20d, 0.25) OVER w AS q25,
       quantile_cont(vol_20d, 0.5) OVER w AS q50, quantile_cont(vol_20d, 0.75) OVER w AS q75,
       CASE WHEN vol_20d <= q25 + 1e-9 THEN 'low'
            WHEN vol_20d <= q50 + 1e-9 THEN 'moderate'
            WHEN vol_20d <= q75 + 1e-9 THEN 'elevated'
            ELSE 'high' END AS vol_regime
FROM panel_fx_measures
WHERE vol_20d IS NOT NULL
WINDOW w AS (PARTITION BY market_id ORDER BY obs_date)
