-- uses: reindexed_signals as signals, signal_correlations
SELECT * FROM reindex_left JOIN signal_correlations USING (market_id, obs_date)
