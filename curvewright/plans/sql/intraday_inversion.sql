-- uses: yield_quotes
WITH spreads AS (
    SELECT moments.*, (long.price - short.price) * 100 AS spread_2s10s
    FROM (SELECT DISTINCT market_id, quoted_at FROM yield_quotes) AS moments
    ASOF JOIN (FROM yield_quotes WHERE series_name = 'yield_2y') AS short
         ON moments.market_id = short.market_id AND moments.quoted_at >= short.quoted_at
    ASOF JOIN (FROM yield_quotes WHERE series_name = 'yield_10y') AS long
         ON moments.market_id = long.market_id AND moments.quoted_at >= long.quoted_at
), spells AS (
    SELECT *, spread_2s10s < 0 AS inverted,
           count(*) FILTER (spread_2s10s >= 0) OVER (PARTITION BY market_id ORDER BY quoted_at)
               AS spell
    FROM spreads
)
SELECT market_id, quoted_at, spread_2s10s, if(inverted, row_number() OVER w, 0) AS streak_rows,
       if(inverted, min(quoted_at) OVER w, NULL) AS inverted_since
FROM spells
WINDOW w AS (PARTITION BY market_id, spell, inverted ORDER BY quoted_at)
