SELECT * FROM unfilled
UNPIVOT INCLUDE NULLS (
    obs_value FOR series_name IN (yield_2y, yield_5y, yield_10y, yield_30y, policy_rate, fx_rate)
)
