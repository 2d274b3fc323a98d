-- uses: clean_observations
WITH requests AS (
    SELECT DISTINCT payload_id, series_id, start_date, end_date,
           payload_id IN (SELECT payload_id FROM clean_observations WHERE verdict = 'ok') AS usable
    FROM feed_payloads
), days AS (
    SELECT series_id, market_id, series_name,
           unnest(range(DATE '2020-01-01', DATE '2024-07-06', INTERVAL 1 DAY))::DATE AS d
    FROM series_catalog
), uncovered AS (
    SELECT *, d - (row_number() OVER (PARTITION BY series_id ORDER BY d))::INTEGER AS gap
    FROM days
    WHERE NOT EXISTS (
        FROM requests AS r
        WHERE usable AND r.series_id = days.series_id AND d BETWEEN start_date AND end_date
    )
), gaps AS (
    SELECT series_id, market_id, series_name, min(d) AS from_date, max(d) AS to_date,
           count(*) FILTER (isodow(d) < 6) AS n_weekdays
    FROM uncovered
    GROUP BY series_id, market_id, series_name, gap
)
SELECT *, (
    SELECT count(*) FROM requests AS r
    WHERE NOT usable AND r.series_id = gaps.series_id
      AND greatest(start_date, from_date) <= least(end_date, to_date)
) AS n_attempts
FROM gaps
