-- uses: clean_panel as panel, curve_measures
WITH shifted AS (
    SELECT market_id, obs_date, return_daily, lag(spread_2s10s_zscore, 5) OVER w AS z,
           lag(spread, 5) OVER w + 0 * return_daily AS a,
           return_daily + 0 * lag(spread, 5) OVER w AS b
    FROM signals JOIN curve_measures USING (market_id, obs_date)
    WINDOW w AS (PARTITION BY market_id ORDER BY obs_date)
), correlated AS (
    SELECT *, CASE WHEN count(a) OVER w >= 30
                    AND least(stddev_samp(a) OVER w, stddev_samp(b) OVER w) >= 1e-9
                   THEN corr(a, b) OVER w END AS correlation
    FROM shifted
    WINDOW w AS (PARTITION BY market_id ORDER BY obs_date ROWS 89 PRECEDING)
), traded AS (
    SELECT *, lag(correlation) OVER (PARTITION BY market_id ORDER BY obs_date) AS known,
           if(abs(known) > 1e-6 AND abs(z) > 1e-6, sign(known * z), 0)::INTEGER AS exposure,
           coalesce(exposure * return_daily, 0) AS gain
    FROM correlated
), summed AS (
    SELECT *, sum(gain) OVER (PARTITION BY market_id ORDER BY obs_date) AS total_gain FROM traded
)
SELECT market_id, obs_date, correlation, exposure, gain, total_gain,
       greatest(0, max(total_gain) OVER (PARTITION BY market_id ORDER BY obs_date)) - total_gain
           AS drawdown
FROM summed
