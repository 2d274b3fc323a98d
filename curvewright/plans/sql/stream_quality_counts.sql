SELECT received_at::DATE AS received_date, coalesce(series_name, 'uncatalogued') AS series_name,
       count(DISTINCT record_id) AS n_records,
       count(*) - count(DISTINCT record_id) AS n_copies,
       count(DISTINCT record_id) FILTER (obs_date IS NULL) AS n_undated,
       count(DISTINCT record_id) FILTER (obs_value IS NULL OR NOT isfinite(obs_value)) AS n_missing,
       count(DISTINCT record_id) FILTER (received_at::DATE - obs_date > 5) AS n_late
FROM observations LEFT JOIN series_catalog USING (series_id)
GROUP BY ALL
