WITH shifted AS (
    SELECT *, lag(spread, 5) OVER w AS spread_lag5, lead(return_daily, 5) OVER w AS fx_return_fwd5
    FROM signals
    WINDOW w AS (PARTITION BY market_id ORDER BY obs_date)
), paired AS (
    SELECT *, spread + 0 * return_daily AS a, return_daily + 0 * spread AS b,
           spread_lag5 + 0 * fx_return_fwd5 AS c, fx_return_fwd5 + 0 * spread_lag5 AS d
    FROM shifted
)
SELECT market_id, obs_date,
       CASE WHEN count(a) OVER w60 >= 20
             AND least(stddev_samp(a) OVER w60, stddev_samp(b) OVER w60) >= 1e-9
            THEN corr(a, b) OVER w60 END AS corr_spread_fx_60d,
       spread_lag5, fx_return_fwd5,
       CASE WHEN count(c) OVER w90 >= 30
             AND least(stddev_samp(c) OVER w90, stddev_samp(d) OVER w90) >= 1e-9
            THEN corr(c, d) OVER w90 END AS lead_lag_correlation
FROM paired
WINDOW w60 AS (PARTITION BY market_id ORDER BY obs_date ROWS 59 PRECEDING),
       w90 AS (PARTITION BY market_id ORDER BY obs_date ROWS 89 PRECEDING)
