-- uses: peer_correlations
WITH RECURSIVE links AS (
    SELECT unnest([market_a, market_b]) AS market_id, unnest([market_b, market_a]) AS peer
    FROM peer_correlations
    WHERE n_returns >= 60 AND return_corr >= 0.7
), reachable AS (
    SELECT DISTINCT market_id, market_id AS other FROM panel
    UNION
    SELECT reachable.market_id, peer FROM reachable JOIN links ON other = links.market_id
)
SELECT market_id, min(other) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.market_id = reachable.market_id) AS n_links
FROM reachable
GROUP BY market_id
