-- uses: panel_before_and_after as unfilled, filled_panel as panel, curve_measures
SELECT new.market_id.id AS market_id, new.obs_date, new.spread_2s10s, new.curve_regime,
       new.spread_2s10s_zscore, new.days_inverted,
       CASE WHEN old.obs_date IS NULL THEN 'inserted'
            WHEN new.spread_2s10s IS DISTINCT FROM old.spread_2s10s
              OR new.days_inverted <> old.days_inverted THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM (FROM curve_measures WHERE market_id.stage = 'after') AS new
LEFT JOIN (FROM curve_measures WHERE market_id.stage = 'before') AS old
       ON new.market_id.id = old.market_id.id AND new.obs_date = old.obs_date
