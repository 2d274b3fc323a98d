-- uses: clean_panel as panel, signals
WITH points AS (SELECT *, ln(if(fx_rate > 0, fx_rate, NULL)) AS y FROM signals)
SELECT market_id, obs_date, count(y) OVER w AS n_values,
       CASE WHEN n_values < 20 THEN NULL
            WHEN min(y) OVER w = max(y) OVER w THEN 0
            ELSE regr_slope(y, row_no) OVER w END AS trend_slope,
       CASE WHEN n_values >= 20 AND min(y) OVER w < max(y) OVER w
            THEN pow(corr(y, row_no) OVER w, 2) END AS r_squared
FROM points
WINDOW w AS (PARTITION BY market_id ORDER BY obs_date ROWS 59 PRECEDING)
