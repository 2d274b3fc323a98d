-- uses: clean_panel as panel, signals
WITH pairs AS (
    SELECT a.market_id, offset_rows, a.spread + 0 * b.return_daily AS x,
           b.return_daily + 0 * a.spread AS y
    FROM (SELECT *, unnest(range(-10, 11))::INTEGER AS offset_rows FROM signals) AS a
    LEFT JOIN signals AS b ON a.market_id = b.market_id AND a.row_no + offset_rows = b.row_no
), profile AS (
    SELECT market_id, offset_rows, count(x) AS n_pairs,
           CASE WHEN count(x) >= 30 AND least(stddev_samp(x), stddev_samp(y)) >= 1e-9
                THEN corr(x, y) END AS correlation
    FROM pairs
    GROUP BY ALL
)
SELECT *, correlation IS NOT NULL AND row_number() OVER (
              PARTITION BY market_id ORDER BY abs(correlation) DESC NULLS LAST, offset_rows
          ) = 1 AS is_strongest
FROM profile
