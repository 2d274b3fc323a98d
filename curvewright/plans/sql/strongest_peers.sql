-- uses: peer_correlations
WITH both_ways AS (
    SELECT market_a AS market_id, market_b AS peer_id, n_returns, return_corr FROM peer_correlations
    UNION ALL
    SELECT market_b, market_a, n_returns, return_corr FROM peer_correlations
)
SELECT market_id, (row_number() OVER w)::INTEGER AS peer_rank, peer_id, n_returns, return_corr
FROM both_ways
WHERE return_corr IS NOT NULL
WINDOW w AS (PARTITION BY market_id ORDER BY round(return_corr, 9) DESC, peer_id)
QUALIFY peer_rank <= 5
