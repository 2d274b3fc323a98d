-- uses: dedupe_last_wins
SELECT series_id, market_id, series_name, obs_date, obs_value
FROM dedupe_last_wins JOIN series_catalog USING (series_id)
