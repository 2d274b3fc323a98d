-- uses: clean_panel as panel, signals
WITH grouped AS (
    SELECT market_id, obs_date, peer_group_id, spread, return_daily
    FROM signals JOIN markets USING (market_id)
    WHERE peer_group_id IS NOT NULL
), compared AS (
    SELECT a.*, count(b.return_daily) AS n_peers, avg(b.return_daily) AS peer_return,
           median(b.spread) AS peer_spread
    FROM grouped AS a
    LEFT JOIN grouped AS b
        ON a.peer_group_id = b.peer_group_id AND a.obs_date = b.obs_date
        AND a.market_id <> b.market_id
    GROUP BY ALL
)
SELECT market_id, obs_date, peer_group_id, n_peers, peer_return,
       return_daily - peer_return AS excess_return, spread - peer_spread AS spread_gap,
       CASE WHEN count(return_daily + peer_return) OVER w >= 20
             AND stddev_samp(peer_return + 0 * return_daily) OVER w >= 1e-9
            THEN regr_slope(return_daily, peer_return) OVER w END AS peer_beta
FROM compared
WINDOW w AS (PARTITION BY market_id ORDER BY obs_date ROWS 59 PRECEDING)
