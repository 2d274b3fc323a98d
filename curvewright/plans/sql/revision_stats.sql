WITH dates AS (
    SELECT series_id, obs_date, count(DISTINCT record_id) AS n_records,
           arg_min(obs_value, record_id) AS first_value,
           arg_max(obs_value, record_id) AS final_value,
           arg_min(received_at::DATE - obs_date, record_id) AS delay
    FROM observations
    WHERE obs_date IS NOT NULL AND isfinite(obs_value)
    GROUP BY ALL
)
SELECT series_id, count(*) AS n_dates, sum(n_records)::BIGINT AS n_records,
       count(*) FILTER (first_value <> final_value) AS n_revised,
       max(abs(final_value - first_value)) AS max_revision,
       count(*) FILTER (delay > 5) AS n_late, max(delay) AS max_delay_days
FROM dates
GROUP BY ALL
