-- uses: signals
WITH volatility AS (
    SELECT market_id, obs_date, fx_rate, return_daily, return_weekly, return_monthly,
           CASE WHEN count(return_daily) OVER w20 = 20
                THEN sqrt(252) * 100 * stddev_samp(return_daily) OVER w20 END AS vol_20d,
           CASE WHEN count(return_daily) OVER w60 = 60
                THEN sqrt(252) * 100 * stddev_samp(return_daily) OVER w60 END AS vol_60d
    FROM signals
    WINDOW w20 AS (PARTITION BY market_id ORDER BY obs_date ROWS 19 PRECEDING),
           w60 AS (PARTITION BY market_id ORDER BY obs_date ROWS 59 PRECEDING)
), edges AS (
    SELECT market_id, quantile_cont(vol_20d, [0.25, 0.5, 0.75]) AS q FROM volatility GROUP BY ALL
)
SELECT volatility.*,
       CASE WHEN vol_20d <= q[1] + 1e-9 THEN 'low'
            WHEN vol_20d <= q[2] + 1e-9 THEN 'moderate'
            WHEN vol_20d <= q[3] + 1e-9 THEN 'elevated'
            WHEN vol_20d IS NOT NULL THEN 'high' END AS vol_regime
FROM volatility JOIN edges USING (market_id)
