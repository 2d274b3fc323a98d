"""Market series names, key columns and input table schemas."""

# Maturity in years of each benchmark yield.
TENORS = {"yield_2y": 2, "yield_5y": 5, "yield_10y": 10, "yield_30y": 30}
YIELDS = tuple(TENORS)

# The value columns of a panel. Yields and the policy rate are in percent.
SERIES = (*YIELDS, "policy_rate", "fx_rate")

# The two yields whose difference is the headline 2s10s spread.
SPREAD_LEGS = ("yield_2y", "yield_10y")

PANEL_KEY = ["market_id", "obs_date"]
OBSERVATION_KEY = ["series_id", "obs_date"]

TABLES = {
    "markets": "market_id bigint, market_name string, region_name string, peer_group_id bigint",
    "series_catalog": "series_id string, market_id bigint, series_name string, series_title string",
    "feed_payloads": (
        "payload_id bigint, series_id string, fetched_at timestamp_ntz, start_date date, "
        "end_date date, http_status int, body_text string"
    ),
    "observations": (
        "record_id bigint, series_id string, obs_date date, obs_value double, "
        "received_at timestamp_ntz"
    ),
    "quotes": (
        "quote_id bigint, series_id string, quoted_at timestamp_ntz, price double, "
        "received_at timestamp_ntz"
    ),
    "market_panel": (
        "market_id bigint, obs_date date, yield_2y double, yield_5y double, yield_10y double, "
        "yield_30y double, policy_rate double, fx_rate double"
    ),
    "recession_months": "market_id bigint, month_start date, in_recession boolean",
}
