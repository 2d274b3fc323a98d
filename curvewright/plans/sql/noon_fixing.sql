-- uses: clean_quotes, dedupe_last_wins
WITH moments AS (
    SELECT series_id, quoted_at, arg_max(price, quote_id) AS price
    FROM clean_quotes
    WHERE price IS NOT NULL
    GROUP BY ALL
), days AS (SELECT DISTINCT series_id, quoted_at::DATE AS quote_date FROM moments)
SELECT days.*, price AS noon_price, quoted_at, obs_value AS stored_value,
       price - obs_value AS difference
FROM days
ASOF LEFT JOIN moments
     ON days.series_id = moments.series_id AND quote_date + INTERVAL 12 HOUR >= quoted_at
LEFT JOIN dedupe_last_wins AS stored ON days.series_id = stored.series_id AND quote_date = obs_date
