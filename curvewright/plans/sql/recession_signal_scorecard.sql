-- uses: clean_panel as panel, curve_measures
WITH readings AS (
    SELECT market_id, date_trunc('month', obs_date) AS reading_month, signal_name,
           round(arg_max(x, obs_date), 6) AS reading
    FROM curve_measures
    UNPIVOT (
        x FOR signal_name IN (spread_2s10s, spread_5s30s, spread_2s5s, spread_2s30s, term_premium)
    )
    GROUP BY ALL
), cases AS (
    SELECT signal_name, horizon_months, reading, in_recession,
           (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM (SELECT *, unnest([6, 12, 18, 24]) AS horizon_months FROM readings)
    JOIN recession_months USING (market_id)
    WHERE month_start = reading_month + to_months(horizon_months) AND in_recession IS NOT NULL
    WINDOW w AS (PARTITION BY signal_name, horizon_months ORDER BY reading DESC)
)
SELECT signal_name, horizon_months, count(*) AS n_cases,
       count(*) FILTER (in_recession) AS n_recessions,
       count(*) FILTER (reading < 0) AS n_warnings,
       count(*) FILTER (in_recession AND reading < 0) AS n_hits,
       (sum(mid_rank) FILTER (in_recession) - n_recessions * (n_recessions + 1) / 2)
           / nullif(n_recessions * (n_cases - n_recessions), 0) AS auc
FROM cases
GROUP BY signal_name, horizon_months
