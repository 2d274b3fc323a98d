WITH bodies AS (
    SELECT DISTINCT payload_id, series_id, fetched_at, http_status,
           if(json_valid(body_text), body_text, NULL) AS body
    FROM feed_payloads
)
SELECT *, CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'request_failed'
               WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
               WHEN json_array_length(body, '$.observations') > 0 THEN 'served'
               ELSE 'empty' END AS outcome
FROM bodies
