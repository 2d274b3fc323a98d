-- uses: two_run_panels as unfilled, filled_panel as panel, all_measures
-- The result of run_restatements, but for the stationarity verdict, which SQL can't state.
WITH cells AS (
    FROM (SELECT market_id.id, market_id.run, obs_date,
                 COLUMNS(* EXCLUDE (market_id, obs_date))::VARCHAR
          FROM all_measures
          WHERE obs_date BETWEEN DATE '2024-06-30' - 1460 AND DATE '2024-06-23')
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (id, run, obs_date))))
), pairs AS (
    SELECT id AS market_id, obs_date, column_name,
           max(cell) FILTER (run = '2024-06-23') AS was, max(cell) FILTER (run = '2024-06-30') AS now,
           abs(try_cast(now AS DOUBLE) - try_cast(was AS DOUBLE)) AS difference
    FROM cells
    GROUP BY id, obs_date, column_name
), outputs(output_name, pattern) AS (
    VALUES ('market_data', 'yield_\d+y|policy_rate|fx_rate'),
           ('yield_curve_analysis', 'spread_\d.*|term_premium|curve_regime|(is|days)_inverted'),
           ('fx_analysis', 'fx_rate|return_.*|vol_(20d|60d|regime)'),
           ('cross_market_analysis', 'corr_spread_fx_60d|spread_lag5|fx_return_fwd5|lead_lag_.*')
)
SELECT output_name, market_id, column_name, count(*) FILTER (was IS NULL) AS n_filled,
       count(*) FILTER (now IS NULL) AS n_withdrawn, count(was || now) AS n_changed,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       if(isfinite(max(difference)), max(difference), NULL) AS max_difference
FROM pairs JOIN outputs ON regexp_full_match(column_name, pattern)
WHERE coalesce(difference > 1e-6 * greatest(abs(try_cast(was AS DOUBLE)), 1), was IS DISTINCT FROM now)
GROUP BY ALL
