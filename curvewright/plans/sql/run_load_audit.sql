-- uses: clean_observations, lookback_panel
WITH replies AS (
    SELECT series_id, count(*) AS n_replies, count(*) FILTER (outcome <> 'served') AS n_unserved
    FROM reply_outcomes
    GROUP BY ALL
), fates AS (
    SELECT *, CASE WHEN verdict NOT IN ('ok', 'not_finite') THEN 'rejected'
                   WHEN DATE '2024-06-30' - obs_date BETWEEN 0 AND 1460 THEN 'kept'
                   ELSE 'out_of_range' END AS fate
    FROM clean_observations
), counted AS (
    SELECT series_id, count(*) AS n_parsed, count(*) FILTER (fate = 'rejected') AS n_rejected,
           count(*) FILTER (fate = 'out_of_range') AS n_out_of_range,
           count(DISTINCT obs_date) FILTER (fate = 'kept') AS n_loaded,
           count(*) FILTER (fate = 'kept') AS n_kept,
           min(obs_date) FILTER (fate = 'kept') AS first_date,
           max(obs_date) FILTER (fate = 'kept') AS last_date
    FROM fates
    GROUP BY ALL
), written AS (
    SELECT market_id, count(*) AS n_written, min(obs_date) AS panel_start,
           max(obs_date) AS panel_end
    FROM lookback_panel
    GROUP BY ALL
)
SELECT DATE '2024-06-30' AS as_of_date, series_id, market_id, series_name,
       coalesce(n_replies, 0) AS n_replies, coalesce(n_unserved, 0) AS n_unserved,
       coalesce(n_parsed, 0) AS n_parsed, coalesce(n_rejected, 0) AS n_rejected,
       coalesce(n_out_of_range, 0) AS n_out_of_range, coalesce(n_loaded, 0) AS n_loaded,
       coalesce(n_kept - n_loaded, 0) AS n_superseded, first_date, last_date,
       coalesce(n_written, 0) AS n_written, panel_start, panel_end
FROM series_catalog
LEFT JOIN replies USING (series_id)
LEFT JOIN counted USING (series_id)
LEFT JOIN written USING (market_id)
