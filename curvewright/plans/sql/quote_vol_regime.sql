-- uses: tick_returns
WITH volatility AS (
    SELECT quote_id, series_id, tick_return,
           CASE WHEN count(tick_return) OVER w = 20
                THEN 10000 * stddev_samp(tick_return) OVER w END AS vol_20
    FROM tick_returns
    WINDOW w AS (PARTITION BY series_id ORDER BY quoted_at, quote_id ROWS 19 PRECEDING)
), edges AS (
    SELECT series_id, quantile_cont(vol_20, [0.25, 0.5, 0.75]) AS q FROM volatility GROUP BY ALL
)
SELECT volatility.*,
       CASE WHEN vol_20 <= q[1] + 1e-9 THEN 'low'
            WHEN vol_20 <= q[2] + 1e-9 THEN 'moderate'
            WHEN vol_20 <= q[3] + 1e-9 THEN 'elevated'
            WHEN vol_20 IS NOT NULL THEN 'high' END AS vol_regime
FROM volatility JOIN edges USING (series_id)
