-- uses: quarter_end_panels as unfilled, filled_panel as panel, report_figures, quality_measures
SELECT market_id.run AS as_of_date, market_id.id AS market_id, * EXCLUDE (market_id)
FROM report_figures
JOIN (
    SELECT market_id, max(null_pct) AS max_null_pct,
           max(days_stale + (market_id.run - DATE '2024-06-30')) AS max_days_stale,
           sum(outliers)::BIGINT AS n_outliers
    FROM quality_measures
    GROUP BY market_id
) USING (market_id)
