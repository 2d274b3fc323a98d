-- uses: cells
WITH filled AS (
    SELECT market_id, series_name, obs_date, obs_value IS NULL AS was_missing,
           last_value(obs_value IGNORE NULLS) OVER (
               PARTITION BY market_id, series_name ORDER BY obs_date ROWS 5 PRECEDING
           ) AS x
    FROM cells
)
SELECT *, avg(x) OVER w AS rolling_mean, stddev_samp(x) OVER w AS rolling_std,
       CASE WHEN count(x) OVER w >= 10 AND min(x) OVER w < max(x) OVER w
            THEN (x - rolling_mean) / rolling_std END AS zscore
FROM filled
WINDOW w AS (PARTITION BY market_id, series_name ORDER BY obs_date ROWS 89 PRECEDING)
