-- uses: clean_panel as panel, signals
SELECT b.market_id, year(b.obs_date)::INTEGER AS obs_year, count(*) AS n_trials,
       count(*) FILTER (sign(a.spread) = sign(b.return_daily)) AS n_hits,
       n_hits / n_trials AS hit_rate, count(*) FILTER (b.return_daily > 0) / n_trials AS up_rate
FROM signals AS a JOIN signals AS b ON a.market_id = b.market_id AND a.row_no + 5 = b.row_no
WHERE a.spread <> 0 AND b.return_daily <> 0
GROUP BY 1, 2
