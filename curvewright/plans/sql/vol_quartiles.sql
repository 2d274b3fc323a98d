-- uses: panel_fx_measures
SELECT market_id, count(vol_20d) AS n_values, quantile_cont(vol_20d, 0.25) AS q25,
       quantile_cont(vol_20d, 0.5) AS q50, quantile_cont(vol_20d, 0.75) AS q75
FROM panel_fx_measures
GROUP BY ALL
