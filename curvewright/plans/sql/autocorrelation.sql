-- uses: clean_panel as panel, signals
WITH sequences AS (
    SELECT market_id, obs_date, unnest(['return', 'squared_return']) AS measure_name,
           unnest([return_daily, return_daily * return_daily]) AS x
    FROM signals
    WHERE return_daily IS NOT NULL
), centred AS (
    SELECT market_id, measure_name, row_number() OVER (w ORDER BY obs_date) AS t,
           count(*) OVER w AS n_values, x - avg(x) OVER w AS c,
           if(min(x) OVER w < max(x) OVER w, var_pop(x) OVER w * n_values, NULL) AS squares
    FROM sequences
    WINDOW w AS (PARTITION BY market_id, measure_name)
), coefficients AS (
    SELECT a.market_id, a.measure_name, lag_rows, a.n_values, sum(a.c * b.c / a.squares) AS acf
    FROM (SELECT *, unnest(range(1, 21))::INTEGER AS lag_rows FROM centred) AS a
    JOIN centred AS b
      ON a.market_id = b.market_id AND a.measure_name = b.measure_name AND a.t - lag_rows = b.t
    GROUP BY ALL
)
SELECT *, n_values * (n_values + 2) * sum(acf * acf / (n_values - lag_rows))
              OVER (PARTITION BY market_id, measure_name ORDER BY lag_rows) AS ljung_box
FROM coefficients
