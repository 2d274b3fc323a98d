-- uses: reply_outcomes
WITH lists AS (
    -- Bare numbers are quoted so that they keep their spelling.
    SELECT payload_id, series_id,
           json_extract(regexp_replace(body, '("v"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '\1"\2"', 'g'),
                        '$.observations[*]') AS elements
    FROM reply_outcomes
    WHERE outcome = 'served'
)
SELECT payload_id, series_id, unnest(range(len(elements)))::INTEGER AS pos,
       unnest(elements) AS element
FROM lists
