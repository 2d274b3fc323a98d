-- uses: cross_market_analysis
SELECT market_id, obs_date, lead_lag_correlation FROM cross_market_analysis
