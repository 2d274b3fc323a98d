-- uses: dedupe_last_wins
SELECT series_id, obs_date, obs_value, count(obs_value) OVER w AS n_values,
       if(n_values >= 10, avg(obs_value) OVER w, NULL) AS rolling_mean,
       if(n_values >= 10, stddev_samp(obs_value) OVER w, NULL) AS rolling_std
FROM dedupe_last_wins
WINDOW w AS (PARTITION BY series_id ORDER BY obs_date ROWS 89 PRECEDING)
