-- uses: cross_market_analysis
SELECT * EXCLUDE (corr_spread_fx_60d)
FROM cross_market_analysis
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY obs_date DESC) > 5
