-- uses: clean_panel as panel, signals
WITH onsets AS (
    SELECT * FROM signals
    QUALIFY spread < 0 AND lag(spread) OVER (PARTITION BY market_id ORDER BY obs_date) >= 0
), ratios AS (
    SELECT a.market_id, offset_rows, b.fx_rate / nullif(a.fx_rate, 0) AS ratio
    FROM (SELECT *, unnest(range(-21, 22))::INTEGER AS offset_rows FROM onsets) AS a
    JOIN signals AS b ON a.market_id = b.market_id AND a.row_no + offset_rows = b.row_no
)
SELECT offset_rows, count(*) AS n_events, count(DISTINCT market_id) AS n_markets,
       avg(ln(ratio)) AS mean_move, stddev_samp(ln(ratio)) AS std_move,
       count(*) FILTER (ratio > 1) / count(*) AS up_share
FROM ratios
WHERE ratio > 0
GROUP BY ALL
