-- uses: scored_cells
SELECT market_id, series_name,
       round_even(count(*) FILTER (was_missing) * 10000 / count(*), 0) / 100 AS null_pct,
       count(*) FILTER (abs(zscore) > 4) AS outliers,
       DATE '2024-06-30' - max(obs_date) FILTER (x IS NOT NULL) AS days_stale
FROM scored_cells
GROUP BY ALL
