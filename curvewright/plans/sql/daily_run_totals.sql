-- uses: run_load_audit
SELECT 1 AS run_no, as_of_date,
       sum(COLUMNS('n_(replies|unserved|parsed|rejected|out_of_range|loaded|superseded)'))::BIGINT,
       (SELECT count(*) FROM lookback_panel) AS n_written,
       min(panel_start) AS panel_start, max(panel_end) AS panel_end
FROM run_load_audit
GROUP BY as_of_date
