-- uses: clean_panel as panel, signals
WITH inverted AS (
    SELECT *, row_no - row_number() OVER (PARTITION BY market_id ORDER BY obs_date) AS episode
    FROM (SELECT *, row_no = count(*) OVER (PARTITION BY market_id) AS is_last FROM signals)
    WHERE spread < 0
), episodes AS (
    SELECT market_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS n_rows,
           min(spread) AS min_spread, min(obs_date) FILTER (spread <= lowest + 1e-9) AS trough_date,
           bool_or(is_last) AS is_ongoing
    FROM (SELECT *, min(spread) OVER (PARTITION BY market_id, episode) AS lowest FROM inverted)
    GROUP BY market_id, episode
), outlook AS (
    SELECT *, (SELECT min(month_start) FROM recession_months AS r
               WHERE r.market_id = episodes.market_id AND in_recession AND month_start > start_date)
                  AS next_recession
    FROM episodes
)
SELECT *, next_recession - start_date AS lead_days FROM outlook
