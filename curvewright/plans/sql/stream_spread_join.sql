-- uses: yield_quotes
WITH pairs AS (
    SELECT long.*, short.quote_id AS partner_id, short.price AS partner_price,
           short.quoted_at >= long.quoted_at - INTERVAL 30 MINUTE AS is_fresh
    FROM (FROM market_quotes WHERE series_name = 'yield_10y') AS long
    ASOF LEFT JOIN (FROM yield_quotes WHERE series_name = 'yield_2y') AS short
         ON long.market_id = short.market_id AND long.quoted_at >= short.quoted_at
)
SELECT quote_id, market_id, quoted_at, if(is_fresh, partner_id, NULL) AS partner_quote_id,
       if(is_fresh, (price - partner_price) * 100, NULL) AS spread_2s10s
FROM pairs
