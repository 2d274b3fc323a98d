-- uses: market_quotes
WITH samples AS (
    SELECT series_id, quoted_at::DATE AS quote_date, market_id,
           time_bucket(INTERVAL 5 MINUTE, quoted_at) AS slot, count(*) AS n,
           last(price ORDER BY quoted_at, quote_id) AS price
    FROM market_quotes
    WHERE series_name = 'fx_rate'
    GROUP BY ALL
), moves AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY series_id, quote_date ORDER BY slot)) AS r
    FROM samples
)
SELECT series_id, quote_date, market_id, sum(n)::BIGINT AS n_quotes, count(r) AS n_returns,
       100 * sqrt(252 * sum(r * r)) AS realised_vol
FROM moves
GROUP BY ALL
