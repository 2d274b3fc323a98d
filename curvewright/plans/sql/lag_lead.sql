-- uses: cross_market_analysis
SELECT market_id, obs_date, spread_lag5, fx_return_fwd5 FROM cross_market_analysis
