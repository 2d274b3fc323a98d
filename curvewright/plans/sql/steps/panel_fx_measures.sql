-- uses: clean_panel as panel, fx_measures
SELECT * FROM fx_measures
