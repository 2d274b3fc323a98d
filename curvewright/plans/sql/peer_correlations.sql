-- uses: clean_panel as panel, signals
WITH moves AS (
    SELECT *, spread - lag(spread) OVER (PARTITION BY market_id ORDER BY obs_date) AS change
    FROM signals JOIN markets USING (market_id)
), pairs AS (
    SELECT a.market_id AS market_a, b.market_id AS market_b, peer_group_id,
           a.return_daily + 0 * b.return_daily AS ra, b.return_daily + 0 * a.return_daily AS rb,
           a.change + 0 * b.change AS ca, b.change + 0 * a.change AS cb
    FROM moves AS a JOIN moves AS b USING (peer_group_id, obs_date)
    WHERE a.market_id < b.market_id
)
SELECT market_a, market_b, peer_group_id, count(ra) AS n_returns,
       CASE WHEN count(ra) >= 20 AND least(stddev_samp(ra), stddev_samp(rb)) >= 1e-9
            THEN corr(ra, rb) END AS return_corr,
       count(ca) AS n_changes,
       CASE WHEN count(ca) >= 20 AND least(stddev_samp(ca), stddev_samp(cb)) >= 1e-9
            THEN corr(ca, cb) END AS change_corr
FROM pairs
GROUP BY ALL
