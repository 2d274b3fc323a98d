-- uses: dedupe_last_wins
SELECT series_id, obs_date, obs_value
FROM dedupe_last_wins
WHERE DATE '2024-06-30' - obs_date BETWEEN 0 AND 1460
