-- uses: reply_outcomes
WITH counts AS (
    SELECT fetched_at::DATE AS fetch_date, outcome, count(*) AS n_replies,
           count(DISTINCT series_id) AS n_series,
           sum(if(outcome = 'served', json_array_length(body, '$.observations'), 0))::BIGINT
               AS n_elements
    FROM reply_outcomes
    GROUP BY ALL
)
SELECT *, n_replies / sum(n_replies) OVER (PARTITION BY fetch_date) AS share FROM counts
