-- uses: yield_curve_analysis
SELECT market_id, obs_date, spread_2s10s, spread_2s10s_zscore FROM yield_curve_analysis
