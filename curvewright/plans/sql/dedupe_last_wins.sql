WITH usable AS (
    SELECT DISTINCT series_id, obs_date, obs_value, record_id
    FROM observations
    WHERE obs_date IS NOT NULL AND obs_value IS NOT NULL
)
SELECT series_id, obs_date, if(isfinite(obs_value), obs_value, NULL) AS obs_value, record_id,
       count(*) OVER w AS n_records
FROM usable
WINDOW w AS (PARTITION BY series_id, obs_date)
QUALIFY record_id = max(record_id) OVER w
