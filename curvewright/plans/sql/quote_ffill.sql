-- uses: clean_quotes
SELECT quote_id, series_id, row_number() OVER w AS row_no,
       last_value(price IGNORE NULLS) OVER (w ROWS 5 PRECEDING) AS filled_price,
       price IS NULL AND filled_price IS NOT NULL AS was_filled
FROM clean_quotes
WINDOW w AS (PARTITION BY series_id ORDER BY quoted_at, quote_id)
