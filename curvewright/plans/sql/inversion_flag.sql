-- uses: yield_curve_analysis
SELECT market_id, obs_date, spread_2s10s, is_inverted FROM yield_curve_analysis
