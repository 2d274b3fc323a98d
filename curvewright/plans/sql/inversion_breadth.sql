-- uses: clean_panel as panel, signals
WITH scoped AS (
    SELECT obs_date, if(region_name IS NULL, 'unknown', 'region') AS scope_name,
           coalesce(region_name, '') AS region_name, spread
    FROM signals LEFT JOIN markets USING (market_id)
    UNION ALL
    SELECT obs_date, 'all', '', spread FROM signals
)
SELECT obs_date, scope_name, region_name, count(*) AS n_markets,
       count(*) FILTER (spread < 0) AS n_inverted, n_inverted / n_markets AS inverted_share,
       median(spread) AS median_spread
FROM scoped
WHERE spread IS NOT NULL
GROUP BY obs_date, scope_name, region_name
