WITH records AS (
    SELECT DISTINCT record_id, series_id, obs_date, received_at,
           if(isfinite(obs_value), obs_value, NULL) AS x
    FROM observations
    WHERE obs_date IS NOT NULL AND obs_value IS NOT NULL
), marked AS (
    SELECT *, row_number() OVER w = 1 OR x IS DISTINCT FROM lag(x) OVER w AS opens,
           row_number() OVER w AS place,
           count(*) OVER (PARTITION BY series_id, obs_date) AS total
    FROM records
    WINDOW w AS (PARTITION BY series_id, obs_date ORDER BY record_id)
)
SELECT series_id, obs_date, row_number() OVER w AS version_no, x AS obs_value,
       coalesce(lead(place) OVER w, total + 1) - place AS n_records, record_id,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM marked
WHERE opens
WINDOW w AS (PARTITION BY series_id, obs_date ORDER BY record_id)
