WITH cutoffs AS (
    SELECT market_id,
           unnest(generate_series(DATE '2020-01-01', DATE '2024-07-01', INTERVAL 1 MONTH))::DATE
               AS cutoff_date
    FROM (SELECT DISTINCT market_id FROM series_catalog)
), known AS (
    SELECT market_id, cutoff_date, series_name,
           max({'day': obs_date, 'id': record_id, 'x': if(isfinite(obs_value), obs_value, NULL)})
               AS seen
    FROM observations JOIN series_catalog USING (series_id) JOIN cutoffs USING (market_id)
    WHERE series_name IN ('yield_2y', 'yield_10y') AND obs_value IS NOT NULL
      AND obs_date < cutoff_date AND received_at < cutoff_date
    GROUP BY ALL
), legs AS (
    SELECT market_id, cutoff_date,
           max(seen.day) FILTER (series_name = 'yield_2y') AS date_2y,
           max(seen.x) FILTER (series_name = 'yield_2y') AS yield_2y,
           max(seen.day) FILTER (series_name = 'yield_10y') AS date_10y,
           max(seen.x) FILTER (series_name = 'yield_10y') AS yield_10y
    FROM cutoffs LEFT JOIN known USING (market_id, cutoff_date)
    GROUP BY ALL
)
SELECT *, (yield_10y - yield_2y) * 100 AS spread_2s10s FROM legs
