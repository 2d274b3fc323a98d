WITH ratios AS (
    SELECT *, row_number() OVER w AS row_no, (yield_10y - yield_2y) * 100 AS spread,
           fx_rate / nullif(lag(fx_rate, 1) OVER w, 0) AS ratio_1,
           fx_rate / nullif(lag(fx_rate, 5) OVER w, 0) AS ratio_5,
           fx_rate / nullif(lag(fx_rate, 21) OVER w, 0) AS ratio_21
    FROM panel
    WINDOW w AS (PARTITION BY market_id ORDER BY obs_date)
)
SELECT * EXCLUDE (ratio_1, ratio_5, ratio_21),
       ln(if(ratio_1 > 0, ratio_1, NULL)) AS return_daily,
       ln(if(ratio_5 > 0, ratio_5, NULL)) AS return_weekly,
       ln(if(ratio_21 > 0, ratio_21, NULL)) AS return_monthly,
       CASE WHEN spread <= -25 THEN 'deeply_inverted'
            WHEN spread <= 0 THEN 'inverted'
            WHEN spread <= 50 THEN 'flat'
            WHEN spread <= 100 THEN 'normal'
            WHEN spread > 100 THEN 'steep' END AS curve_regime
FROM ratios
