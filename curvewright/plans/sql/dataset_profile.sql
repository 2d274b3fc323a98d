-- uses: label_series
WITH shapes AS (
    SELECT market_id, count(DISTINCT obs_date) AS n_rows, count(DISTINCT series_id) AS n_series
    FROM label_series
    GROUP BY ALL
), extents AS (
    SELECT series_id, market_id, series_name, count(obs_date) AS n_obs,
           min(obs_date) AS first_date, max(obs_date) AS last_date
    FROM series_catalog LEFT JOIN dedupe_last_wins USING (series_id)
    GROUP BY ALL
)
SELECT extents.*, coalesce(n_rows, 0) AS n_rows, coalesce(n_series, 0) AS n_series
FROM extents LEFT JOIN shapes USING (market_id)
