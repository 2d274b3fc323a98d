-- uses: panel_fx_measures
SELECT market_id, obs_date, return_daily, return_weekly, return_monthly FROM panel_fx_measures
