-- uses: clean_panel as panel, signals
SELECT market_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS n_rows,
       count(*) FILTER (spread < 0) AS n_inverted, avg(spread) AS mean_spread,
       arg_max(spread, obs_date) AS end_spread, arg_max(fx_rate, obs_date) AS end_fx_rate,
       sum(return_daily) AS total_return,
       sqrt(252) * 100 * stddev_samp(return_daily) AS realised_vol
FROM signals
GROUP BY ALL
