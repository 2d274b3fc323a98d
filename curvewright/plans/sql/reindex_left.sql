-- uses: label_series
WITH curve AS (
    SELECT market_id, obs_date,
           (max(obs_value) FILTER (series_name = 'yield_10y')
            - max(obs_value) FILTER (series_name = 'yield_2y')) * 100 AS spread_2s10s
    FROM label_series
    WHERE series_name IN ('yield_2y', 'yield_10y')
    GROUP BY ALL
), rates AS (
    SELECT market_id, obs_date,
           obs_value / nullif(lag(obs_value) OVER (PARTITION BY series_id ORDER BY obs_date), 0)
               AS ratio
    FROM label_series
    WHERE series_name = 'fx_rate'
)
SELECT curve.*, ln(if(ratio > 0, ratio, NULL)) AS return_daily
FROM curve LEFT JOIN rates USING (market_id, obs_date)
