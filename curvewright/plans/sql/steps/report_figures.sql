-- uses: curve_measures, fx_measures
WITH last_rows AS (
    SELECT market_id, obs_date::VARCHAR AS report_date, curve_regime, days_inverted, vol_regime,
           [policy_rate, yield_2y, yield_5y, yield_10y, yield_30y, spread_2s10s, spread_5s30s,
            panel.fx_rate, return_daily * 100, vol_20d, vol_60d] AS figures,
           [100, 100, 100, 100, 100, 10, 10, 10000, 10000, 100, 100] AS scales
    FROM panel
    JOIN curve_measures USING (market_id, obs_date)
    JOIN fx_measures USING (market_id, obs_date)
    QUALIFY obs_date = max(obs_date) OVER (PARTITION BY market_id)
), scaled AS (
    -- Going through text gives the shortest decimal form of each double.
    SELECT *, list_transform(figures, lambda x, i: x::VARCHAR::DECIMAL(38, 22) * scales[i]) AS units
    FROM last_rows
), shortened AS (
    SELECT *, list_transform(units, lambda x, i:
               if(x - floor(x) = 0.5, floor(x) + abs(floor(x) % 2), round(x))::DOUBLE / scales[i]
           ) AS f
    FROM scaled
)
SELECT market_id, report_date, f[1] AS policy_rate_pct, f[2] AS yield_2y_pct, f[3] AS yield_5y_pct,
       f[4] AS yield_10y_pct, f[5] AS yield_30y_pct, f[6] AS spread_2s10s_bps,
       f[7] AS spread_5s30s_bps, curve_regime, days_inverted, f[8] AS fx_rate,
       f[9] AS return_daily_pct, f[10] AS vol_20d_annualised, f[11] AS vol_60d_annualised,
       vol_regime
FROM shortened
