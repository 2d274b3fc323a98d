-- uses: clean_quotes
SELECT series_id, time_bucket(INTERVAL 15 MINUTE, quoted_at) AS window_start,
       first(price ORDER BY quoted_at, quote_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY quoted_at, quote_id) AS close_price,
       count(*) AS n_quotes
FROM clean_quotes
WHERE price IS NOT NULL
GROUP BY ALL
