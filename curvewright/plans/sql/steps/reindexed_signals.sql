-- uses: reindex_left
SELECT market_id, obs_date, spread_2s10s AS spread, return_daily FROM reindex_left
