-- uses: dedupe_last_wins
WITH last_seen AS (
    SELECT series_id, market_id, series_name,
           max(obs_date) FILTER (obs_value IS NOT NULL AND obs_date <= '2024-06-30') AS last_date
    FROM series_catalog LEFT JOIN dedupe_last_wins USING (series_id)
    GROUP BY ALL
)
SELECT *,
       len(list_filter(generate_series(last_date + 1, DATE '2024-06-30', INTERVAL 1 DAY),
                       lambda day: isodow(day) <= 5)) AS weekdays_stale,
       coalesce(weekdays_stale > 5, true) AS is_stale
FROM last_seen
