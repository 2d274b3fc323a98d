-- uses: yield_curve_analysis
SELECT market_id, obs_date, spread_2s10s, curve_regime FROM yield_curve_analysis
