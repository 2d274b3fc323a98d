-- uses: reply_elements
WITH raw AS (
    SELECT payload_id, pos, series_id, element ->> '$.d' AS d,
           trim(element ->> ('$."' || series_id || '".v'), ' ') AS v
    FROM reply_elements
), typed AS (
    SELECT *, if(regexp_full_match(d, '\d{4}-\d\d-\d\d'), try_cast(d AS DATE), NULL) AS obs_date,
           CASE WHEN obs_date IS NULL THEN 'bad_date'
                WHEN v IS NULL OR v = '' THEN 'missing_value'
                WHEN regexp_full_match(lower(v), '[+-]?(nan|inf|infinity)') THEN 'not_finite'
                WHEN NOT regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    THEN 'bad_value'
                WHEN isfinite(try_cast(v AS DOUBLE)) THEN 'ok'
                ELSE 'not_finite' END AS verdict
    FROM raw
)
SELECT payload_id, pos, series_id, obs_date,
       if(verdict = 'ok', try_cast(v AS DOUBLE), NULL) AS obs_value, verdict
FROM typed
