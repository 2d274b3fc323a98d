-- uses: clean_quotes
SELECT *, (price - avg(price) OVER w) / stddev_samp(price) OVER w AS zscore
FROM clean_quotes
WINDOW w AS (PARTITION BY series_id ORDER BY quoted_at, quote_id ROWS 89 PRECEDING)
QUALIFY count(price) OVER w >= 10 AND min(price) OVER w < max(price) OVER w AND abs(zscore) > 4
