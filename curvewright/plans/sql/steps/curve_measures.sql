-- uses: signals
WITH spells AS (
    SELECT *, count(*) FILTER (spread >= 0 OR spread IS NULL)
                  OVER (PARTITION BY market_id ORDER BY obs_date) AS spell
    FROM signals
)
SELECT market_id, obs_date, spread AS spread_2s10s,
       (yield_30y - yield_5y) * 100 AS spread_5s30s,
       (yield_5y - yield_2y) * 100 AS spread_2s5s,
       (yield_30y - yield_2y) * 100 AS spread_2s30s,
       (yield_10y - policy_rate) * 100 AS term_premium,
       curve_regime,
       CASE WHEN count(spread) OVER w >= 10 AND stddev_samp(spread) OVER w >= 1e-9
            THEN (spread - avg(spread) OVER w) / stddev_samp(spread) OVER w
       END AS spread_2s10s_zscore,
       coalesce(spread < 0, false) AS is_inverted,
       row_number() OVER (PARTITION BY market_id, spell ORDER BY obs_date) - 1 AS days_inverted
FROM spells
WINDOW w AS (PARTITION BY market_id ORDER BY obs_date ROWS 29 PRECEDING)
