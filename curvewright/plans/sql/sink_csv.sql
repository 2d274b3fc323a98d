-- uses: sort_by_date
SELECT obs_date, market_id, market_name, sort_by_date.* EXCLUDE (market_id, obs_date)
FROM sort_by_date LEFT JOIN markets USING (market_id)
