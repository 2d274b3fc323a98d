-- uses: yield_curve_analysis
SELECT market_id, obs_date, spread_2s10s, spread_5s30s, spread_2s5s, spread_2s30s
FROM yield_curve_analysis
