-- uses: clean_panel as panel, signals
WITH known AS (
    SELECT *, row_number() OVER w AS known_no, lag(curve_regime) OVER w AS from_regime
    FROM signals
    WHERE spread IS NOT NULL
    WINDOW w AS (PARTITION BY market_id ORDER BY obs_date)
)
SELECT market_id, obs_date, from_regime, curve_regime AS to_regime, spread AS spread_2s10s,
       known_no - lag(known_no, 1, 1) OVER (PARTITION BY market_id ORDER BY obs_date)
           AS rows_in_previous
FROM known
WHERE from_regime <> curve_regime
