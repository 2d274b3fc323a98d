-- uses: clean_observations
SELECT series_id, obs_date, obs_value, payload_id
FROM clean_observations
WHERE verdict IN ('ok', 'not_finite') AND obs_date BETWEEN '2020-01-01' AND '2024-06-30'
QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY payload_id DESC, pos DESC) = 1
