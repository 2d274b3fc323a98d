-- uses: clean_panel
WITH grid AS (
    SELECT market_id, obs_date, unnest([2, 3, 5, 7, 10, 20, 30]) AS tenor_years,
           unnest([yield_2y, NULL, yield_5y, NULL, yield_10y, NULL, yield_30y]) AS known
    FROM clean_panel
), points AS (
    SELECT *, if(known IS NULL, NULL, {'x': tenor_years, 'y': known}) AS point FROM grid
), brackets AS (
    SELECT *, max(point) OVER (PARTITION BY market_id, obs_date ORDER BY tenor_years) AS a,
           min(point) OVER (PARTITION BY market_id, obs_date ORDER BY tenor_years DESC) AS b
    FROM points
)
SELECT market_id, obs_date, tenor_years,
       coalesce(known, a.y + (b.y - a.y) * (tenor_years - a.x) / (b.x - a.x)) AS yield_pct,
       known IS NULL AS is_interpolated
FROM brackets
WHERE a IS NOT NULL AND b IS NOT NULL
