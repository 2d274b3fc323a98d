-- uses: dedupe_last_wins, load_series
SELECT series_id, obs_date,
       if(fresh.series_id IS NULL, stored.obs_value, fresh.obs_value) AS obs_value,
       stored.obs_value AS previous_value,
       CASE WHEN stored.series_id IS NULL THEN 'inserted'
            WHEN fresh.series_id IS NULL THEN 'kept'
            WHEN fresh.obs_value IS DISTINCT FROM stored.obs_value THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM dedupe_last_wins AS stored FULL JOIN load_series AS fresh USING (series_id, obs_date)
