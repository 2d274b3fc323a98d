-- uses: clean_quotes
SELECT quote_id, series_id, quoted_at,
       max(quoted_at) OVER (
           PARTITION BY series_id ORDER BY quote_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_seen
FROM clean_quotes
QUALIFY quoted_at < newest_seen - INTERVAL 10 MINUTE
