-- uses: clean_quotes
SELECT * FROM clean_quotes JOIN series_catalog USING (series_id)
WHERE price IS NOT NULL AND (series_name <> 'fx_rate' OR price > 0)
