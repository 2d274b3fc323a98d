WITH firsts AS (
    SELECT series_id, series_name, obs_date, arg_min(obs_value, record_id) AS x,
           arg_min(obs_value, record_id) <> arg_max(obs_value, record_id) AS corrected
    FROM observations JOIN series_catalog USING (series_id)
    WHERE obs_date IS NOT NULL AND isfinite(obs_value)
    GROUP BY ALL
), scored AS (
    SELECT *, CASE WHEN count(*) OVER w >= min_values AND stddev_samp(x) OVER w >= 1e-9
                   THEN abs(x - avg(x) OVER w) / stddev_samp(x) OVER w END AS distance
    FROM firsts, (VALUES (30, 10), (90, 10), (250, 30)) AS frames(window_rows, min_values)
    WINDOW w AS (PARTITION BY series_id, window_rows ORDER BY obs_date
                 ROWS window_rows - 1 PRECEDING)
)
SELECT series_name, window_rows, min_values, threshold, count(*) AS n_values,
       count(*) FILTER (distance > threshold + 1e-6) AS n_flagged,
       count(*) FILTER (corrected) AS n_corrected,
       count(*) FILTER (corrected AND distance > threshold + 1e-6) AS n_caught,
       n_caught / nullif(n_flagged, 0) AS flag_precision,
       n_caught / nullif(n_corrected, 0) AS flag_recall
FROM scored, (VALUES (2), (3), (4)) AS thresholds(threshold)
GROUP BY series_name, window_rows, min_values, threshold
