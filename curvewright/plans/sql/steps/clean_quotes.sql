SELECT DISTINCT quote_id, series_id, quoted_at, if(isfinite(price), price, NULL) AS price
FROM quotes
