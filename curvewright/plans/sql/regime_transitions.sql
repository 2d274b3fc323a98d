-- uses: clean_panel as panel, signals
WITH counts AS (
    SELECT a.market_id, a.curve_regime AS from_regime, b.curve_regime AS to_regime,
           count(*) AS n_transitions
    FROM signals AS a JOIN signals AS b ON a.market_id = b.market_id AND a.row_no + 1 = b.row_no
    WHERE a.spread IS NOT NULL AND b.spread IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_transitions / sum(n_transitions) OVER (PARTITION BY market_id, from_regime)
              AS probability
FROM counts
