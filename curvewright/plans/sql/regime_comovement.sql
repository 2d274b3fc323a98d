-- uses: panel_fx_measures
WITH counts AS (
    SELECT market_id, curve_regime, vol_regime, count(*) AS n_rows
    FROM signals JOIN panel_fx_measures USING (market_id, obs_date)
    WHERE curve_regime IS NOT NULL AND vol_regime IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY market_id) AS share,
       (curve_regime LIKE '%inverted') = (vol_regime IN ('elevated', 'high')) AS regimes_agree
FROM counts
