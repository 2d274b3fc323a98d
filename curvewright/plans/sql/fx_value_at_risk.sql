-- uses: clean_panel as panel, signals
WITH histories AS (
    SELECT market_id, obs_date, -return_daily AS loss,
           list(-return_daily) OVER (PARTITION BY market_id ORDER BY obs_date
                                     ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING) AS history
    FROM signals
    WHERE isfinite(return_daily)
), forecasts AS (
    SELECT market_id, obs_date, loss,
           list_aggregate(history, 'quantile_cont', 0.99) AS value_at_risk, history
    FROM histories
    WHERE len(history) = 250
)
SELECT * EXCLUDE (history),
       list_avg([x FOR x IN history IF x >= value_at_risk - 1e-9]) AS tail_loss,
       loss > value_at_risk + 1e-9 AS is_breach,
       avg(is_breach::INTEGER) OVER (PARTITION BY market_id ORDER BY obs_date) AS breach_rate
FROM forecasts
