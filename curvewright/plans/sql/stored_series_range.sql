-- uses: dedupe_last_wins
SELECT series_id, obs_date, obs_value
FROM dedupe_last_wins
WHERE obs_date BETWEEN '2020-01-01' AND '2024-06-30'
