-- uses: clean_panel
WITH premiums AS (
    SELECT *, lag((yield_10y - policy_rate) * 100) OVER w AS premium_before,
           lead((yield_10y - policy_rate) * 100, 5) OVER w AS premium_after
    FROM clean_panel
    WINDOW w AS (PARTITION BY market_id ORDER BY obs_date)
), moves AS (
    SELECT *, (policy_rate - lag(policy_rate) OVER (PARTITION BY market_id ORDER BY obs_date)) * 100
                  AS change_bps
    FROM premiums
    WHERE policy_rate IS NOT NULL
    QUALIFY change_bps <> 0
), cycles AS (
    SELECT *, obs_date - lag(obs_date) OVER w AS days_since_move,
           row_number() OVER w
           - row_number() OVER (PARTITION BY market_id, change_bps > 0 ORDER BY obs_date) AS island
    FROM moves
    WINDOW w AS (PARTITION BY market_id ORDER BY obs_date)
)
SELECT market_id, obs_date, policy_rate, change_bps, days_since_move,
       row_number() OVER (PARTITION BY market_id, change_bps > 0, island ORDER BY obs_date)
           AS cycle_step,
       premium_before, premium_after
FROM cycles
