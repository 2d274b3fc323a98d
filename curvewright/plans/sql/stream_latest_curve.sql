WITH newest AS (
    SELECT *
    FROM observations JOIN series_catalog USING (series_id)
    WHERE obs_date IS NOT NULL AND isfinite(obs_value) AND series_name IN ('yield_2y', 'yield_10y')
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC, record_id DESC) = 1
), legs AS (
    SELECT market_id,
           max(obs_date) FILTER (series_name = 'yield_2y') AS date_2y,
           max(obs_value) FILTER (series_name = 'yield_2y') AS yield_2y,
           max(obs_date) FILTER (series_name = 'yield_10y') AS date_10y,
           max(obs_value) FILTER (series_name = 'yield_10y') AS yield_10y
    FROM newest
    GROUP BY ALL
)
SELECT *, (yield_10y - yield_2y) * 100 AS spread_2s10s,
       CASE WHEN spread_2s10s <= -25 THEN 'deeply_inverted'
            WHEN spread_2s10s <= 0 THEN 'inverted'
            WHEN spread_2s10s <= 50 THEN 'flat'
            WHEN spread_2s10s <= 100 THEN 'normal'
            WHEN spread_2s10s > 100 THEN 'steep' END AS curve_regime
FROM legs
