-- uses: panel_fx_measures
SELECT market_id, obs_date, vol_20d, vol_60d FROM panel_fx_measures
