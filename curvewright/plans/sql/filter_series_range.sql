-- uses: label_series
SELECT series_id, obs_date, obs_value
FROM label_series
WHERE obs_date BETWEEN '2020-01-01' AND '2024-06-30'
