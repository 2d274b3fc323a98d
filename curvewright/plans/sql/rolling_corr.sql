-- uses: cross_market_analysis
SELECT market_id, obs_date, corr_spread_fx_60d FROM cross_market_analysis
