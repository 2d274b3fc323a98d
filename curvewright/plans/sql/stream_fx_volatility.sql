-- uses: panel_fx_measures
SELECT * EXCLUDE (fx_rate, vol_regime) FROM panel_fx_measures
