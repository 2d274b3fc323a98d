-- uses: stream_load_series
SELECT series_id, obs_date, obs_value FROM stream_load_series
