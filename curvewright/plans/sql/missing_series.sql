-- uses: reply_outcomes
SELECT series_id, market_id, series_name,
       coalesce(arg_max(outcome, payload_id), 'never_fetched') AS reason,
       count(payload_id) AS n_replies
FROM series_catalog LEFT JOIN reply_outcomes USING (series_id)
GROUP BY ALL
HAVING count(*) FILTER (outcome = 'served') = 0
