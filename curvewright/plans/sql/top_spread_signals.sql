-- uses: yield_curve_analysis
SELECT obs_date,
       row_number() OVER (
           PARTITION BY obs_date ORDER BY round(abs(spread_2s10s_zscore), 6) DESC, market_id
       )::INTEGER AS signal_rank,
       market_id, spread_2s10s, spread_2s10s_zscore AS zscore
FROM yield_curve_analysis
WHERE spread_2s10s_zscore IS NOT NULL
QUALIFY signal_rank <= 10
