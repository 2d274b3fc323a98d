-- uses: dedupe_last_wins
WITH days AS (
    SELECT series_id,
           unnest(generate_series(DATE '2020-01-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE
               AS obs_date
    FROM (SELECT DISTINCT series_id FROM observations)
)
SELECT series_id, obs_date, obs_value, obs_value IS NULL AS is_gap
FROM days LEFT JOIN dedupe_last_wins USING (series_id, obs_date)
WHERE isodow(obs_date) <= 5
