-- uses: tick_returns, yield_quotes
WITH ticks AS (
    SELECT t.quote_id, t.market_id, t.quoted_at, tick_return,
           (long.price - short.price) * 100 AS spread_2s10s,
           tick_return + 0 * spread_2s10s AS x, spread_2s10s + 0 * tick_return AS y
    FROM tick_returns AS t
    ASOF LEFT JOIN (FROM yield_quotes WHERE series_name = 'yield_2y') AS short
         ON t.market_id = short.market_id AND t.quoted_at >= short.quoted_at
    ASOF LEFT JOIN (FROM yield_quotes WHERE series_name = 'yield_10y') AS long
         ON t.market_id = long.market_id AND t.quoted_at >= long.quoted_at
)
SELECT quote_id, market_id, tick_return, spread_2s10s,
       CASE WHEN count(x) OVER w >= 20
             AND least(stddev_samp(x) OVER w, stddev_samp(y) OVER w) >= 1e-9
            THEN corr(x, y) OVER w END AS correlation
FROM ticks
WINDOW w AS (PARTITION BY market_id ORDER BY quoted_at, quote_id ROWS 59 PRECEDING)
