-- uses: reply_elements
WITH members AS (
    SELECT payload_id, pos, element, unnest(json_keys(element)) AS series_id FROM reply_elements
)
SELECT payload_id, pos, series_id, element ->> '$.d' AS raw_date,
       element ->> ('$."' || series_id || '".v') AS raw_value
FROM members
WHERE series_id <> 'd'
