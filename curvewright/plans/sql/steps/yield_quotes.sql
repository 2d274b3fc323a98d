-- uses: market_quotes
SELECT market_id, series_name, quoted_at, arg_max(price, quote_id) AS price,
       max(quote_id) AS quote_id
FROM market_quotes
WHERE series_name IN ('yield_2y', 'yield_10y')
GROUP BY ALL
