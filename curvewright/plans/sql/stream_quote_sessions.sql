-- uses: clean_quotes
WITH pauses AS (
    SELECT *, (epoch_us(quoted_at) - lag(epoch_us(quoted_at))
                   OVER (PARTITION BY series_id ORDER BY quoted_at, quote_id)) / 1e6 AS pause
    FROM clean_quotes
    WHERE price IS NOT NULL
), sessions AS (
    SELECT *, count(*) FILTER (pause > 1800)
                  OVER (PARTITION BY series_id ORDER BY quoted_at, quote_id) AS session_no
    FROM pauses
)
SELECT series_id, min(quoted_at) AS session_start, max(quoted_at) AS session_end,
       count(*) AS n_quotes, max(pause) FILTER (pause > 1800) AS silence_seconds
FROM sessions
GROUP BY series_id, session_no
