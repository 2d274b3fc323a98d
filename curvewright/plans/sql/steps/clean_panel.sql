SELECT market_id, obs_date,
       if(isfinite(yield_2y), yield_2y, NULL) AS yield_2y,
       if(isfinite(yield_5y), yield_5y, NULL) AS yield_5y,
       if(isfinite(yield_10y), yield_10y, NULL) AS yield_10y,
       if(isfinite(yield_30y), yield_30y, NULL) AS yield_30y,
       if(isfinite(policy_rate), policy_rate, NULL) AS policy_rate,
       if(isfinite(fx_rate), fx_rate, NULL) AS fx_rate
FROM market_panel
