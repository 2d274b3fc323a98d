-- uses: market_quotes
SELECT *, ln(price / lag(price) OVER (PARTITION BY series_id ORDER BY quoted_at, quote_id))
              AS tick_return
FROM market_quotes
WHERE series_name = 'fx_rate'
