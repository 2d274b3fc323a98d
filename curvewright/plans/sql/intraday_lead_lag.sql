-- uses: intraday_spread_fx_corr
WITH shifted AS (
    SELECT quote_id, market_id, quoted_at, lag(spread_2s10s, 5) OVER w AS spread_lag5,
           lead(tick_return, 5) OVER w AS fx_return_fwd5
    FROM intraday_spread_fx_corr JOIN clean_quotes USING (quote_id)
    WINDOW w AS (PARTITION BY market_id ORDER BY quoted_at, quote_id)
), paired AS (
    SELECT *, spread_lag5 + 0 * fx_return_fwd5 AS x, fx_return_fwd5 + 0 * spread_lag5 AS y
    FROM shifted
)
SELECT quote_id, market_id, spread_lag5, fx_return_fwd5, count(x) OVER w AS n_pairs,
       CASE WHEN n_pairs >= 30 AND least(stddev_samp(x) OVER w, stddev_samp(y) OVER w) >= 1e-9
            THEN corr(x, y) OVER w END AS lead_lag_correlation
FROM paired
WINDOW w AS (PARTITION BY market_id ORDER BY quoted_at, quote_id ROWS 89 PRECEDING)
