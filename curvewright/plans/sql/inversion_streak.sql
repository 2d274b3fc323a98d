-- uses: yield_curve_analysis
SELECT market_id, obs_date, is_inverted, days_inverted FROM yield_curve_analysis
