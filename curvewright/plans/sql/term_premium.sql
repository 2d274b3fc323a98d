-- uses: yield_curve_analysis
SELECT market_id, obs_date, term_premium FROM yield_curve_analysis
