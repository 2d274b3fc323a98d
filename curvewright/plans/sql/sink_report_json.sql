-- uses: clean_panel as unfilled, filled_panel as panel, report_figures, quality_measures
-- Staleness is measured to 2024-07-05, five days later than in quality_measures.
SELECT *
FROM report_figures
JOIN (
    PIVOT quality_measures
    ON series_name IN ('yield_2y', 'yield_5y', 'yield_10y', 'yield_30y', 'policy_rate', 'fx_rate')
    USING max(null_pct) AS null_pct, max(outliers) AS outliers, max(days_stale + 5) AS days_stale
    GROUP BY market_id
) USING (market_id)
