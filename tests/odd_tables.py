"""Small input tables covering edge cases. All data, including malformed responses, is synthetic."""

import json
from datetime import date, datetime, time, timedelta

import numpy as np

from curvewright.schema import SERIES

NAN, INF = float("nan"), float("inf")
FEED_MARKETS = (101, 102, 103)
SKEWED_SERIES = "M101.fx_rate"

MARKET_NAMES = (
    "Plain",
    "",
    " padded ",
    'say "so", twice',
    "two\nlines",
    "dos\r\nlines",
    "bare\rreturn",
    "#hash",
    "back\\slash\\",
    "Ørésund's",
    "null",
    '""',
    "\ttab",
)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return randomly ordered rows for each input table, keyed by table name."""
    rng = np.random.default_rng(7)
    tables = {
        "markets": _make_markets(),
        "series_catalog": _make_catalog(),
        "market_panel": _make_panel(rng),
        "recession_months": _make_recessions(rng),
        "observations": _make_observations(rng),
        "feed_payloads": _make_responses(rng),
        "quotes": _make_quotes(rng),
    }
    return {
        name: [rows[i] for i in rng.permutation(len(rows))]
        for name, rows in tables.items()
    }


def _make_markets():
    regions = ("North", "north", "", "all", None)
    return [
        (
            market,
            name,
            regions[market % 5],
            None if market == 4 else 1 if market < 12 else 2,
        )
        for market, name in enumerate(MARKET_NAMES, start=1)
    ]


def _make_catalog():
    entries = [(f"M{m}.{name}", m, name, None) for m in FEED_MARKETS for name in SERIES]
    extras = [
        ("other", 101, "YIELD_2Y", "not one of the six"),
        ("silent", 104, "yield_2y", None),
    ]
    return [entry for entry in entries if entry[0] != "M103.yield_2y"] + extras


def _make_series_ids():
    return [f"M{m}.{name}" for m in FEED_MARKETS for name in SERIES] + [
        "other",
        "m101.fx_rate",
        "",
    ]


def _walk(rng, n, start, step_std, decimals):
    return np.round(start + np.cumsum(rng.normal(0, step_std, n)), decimals)


def _inject_bad_values(rng, values, fraction):
    """Randomly inject nulls, NaN, infinities, zeros, decimal shifts and sign flips."""
    values = [float(value) for value in values]
    for index in np.flatnonzero(rng.random(len(values)) < fraction):
        choices = (None, None, NAN, INF, -INF, 0.0, values[index] * 10, -values[index])
        values[index] = choices[rng.integers(len(choices))]
    return values


def _make_panel(rng):
    rows, n = [], 420
    bloc_returns = rng.normal(0, 0.005, n) * np.repeat(rng.choice([1, 3], n // 30), 30)
    for market in (-5, *range(1, 15)):
        noise = rng.normal(0, 0.003, n)
        columns = {name: _walk(rng, n, 1.0, 0.06, 2) for name in SERIES}
        columns["policy_rate"] = np.repeat(_walk(rng, n // 20, 1, 0.3, 1), 20)
        columns["fx_rate"] = np.round(
            0.8 * np.exp(np.cumsum(noise + bloc_returns * (market > 6))), 4
        )
        if market == 1:
            columns = {
                name: np.full(n, 0.1 * (rank + 1)) for rank, name in enumerate(SERIES)
            }
        elif market == 2:
            columns["fx_rate"] = np.round(columns["fx_rate"] * 30_000, 4)
            columns["yield_5y"] = np.round(3 + 0.01 * np.arange(n), 2)
            columns["yield_2y"] = np.round(columns["yield_2y"] + 0.4, 2)
        elif market == 3:
            columns["fx_rate"] = -columns["fx_rate"]
            for values in columns.values():
                values[100:230] = values[100]
        bad_fraction = 0.03 if market in (-5, 4, 5, 6) else 0
        columns = {
            name: _inject_bad_values(rng, values, bad_fraction)
            for name, values in columns.items()
        }
        if market == 4:
            columns["yield_30y"] = [None] * n
            columns["yield_2y"][:9] = columns["fx_rate"][-9:] = [None] * 9
            columns["yield_10y"][50:57] = [NAN] * 7
        length = {5: 1, 6: 31, 11: 70}.get(market, n)
        offset = 1 if market == 11 else 0
        dates = [
            date(2019, 11, 1) + timedelta(days=4 * i + offset) for i in range(length)
        ]
        rows += [(market, *row) for row in zip(dates, *columns.values())]
    return rows


def _make_recessions(rng):
    months = [
        date(year, month, 1) for year in range(2020, 2025) for month in range(1, 13)
    ]
    states = (True, False, False, None)
    return [
        (market, month, states[rng.integers(4)])
        for market in range(2, 20)
        for month in months
        if rng.random() < 0.9
    ]


def _make_feed_dates():
    boundary_dates = [
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2020, 6, 30),
        date(2020, 7, 1),
    ]
    return [
        date(1969, 12, 28),
        *boundary_dates,
        *(date(2024, 3, 1) + timedelta(days=i) for i in range(126)),
    ]


def _make_observations(rng):
    rows = []
    for series_id in _make_series_ids():
        dates = _make_feed_dates() * (8 if series_id == SKEWED_SERIES else 1)
        dates = [day for day in dates if rng.random() < 0.85] + dates[-40::3] + [None]
        if series_id == "M102.yield_30y":
            dates = dates[:1]
        values = _inject_bad_values(rng, _walk(rng, len(dates), 2, 0.03, 2), 0.05)
        for day, value in zip(dates, values):
            delay = timedelta(days=int(rng.choice([0, 0, 0, 1, -2, 5, 6, 70])))
            received_at = datetime.combine(
                day or date(2024, 6, 1), time(int(rng.choice([0, 18])))
            )
            rows.append((series_id, day, value, received_at + delay))
    rows.append(("undated", None, 1.0, datetime(2024, 6, 1)))
    ids = rng.permutation(len(rows)).tolist()
    records = [(i * 10**12 - 10**14, *row) for i, row in zip(ids, rows)]
    return records + records[::17] + records[:1] * 50


def _make_responses(rng):
    edge_values = (
        None,
        "",
        "  ",
        " 2.50 ",
        2.5,
        0,
        "0",
        "+3.10",
        "3.1e+00",
        "3,10",
        "3.10%",
        "n/a",
    )
    edge_values += (
        "NaN",
        "-inf",
        "+INFINITY",
        "1e999",
        "1d",
        "1_000",
        ".5",
        "5.",
        "0x10",
    )
    edge_values += ("é", True)
    invalid_dates = (
        None,
        "",
        "pending",
        "2024-02-30",
        "2024-6-3",
        "2024-06-03 ",
        "2024",
        20240603,
    )

    def make_element(series_id, day, value):
        if rng.random() > 0.1:
            return {"d": day.isoformat(), series_id: {"v": f"{value:.2f}"}}
        edge_value = edge_values[rng.integers(len(edge_values))]
        variants = (
            *[{"d": day.isoformat(), series_id: {"v": edge_value}}] * 6,
            {
                "d": invalid_dates[rng.integers(len(invalid_dates))],
                series_id: {"v": "1"},
            },
            {
                series_id: {"note": 'a "v": 1', "v": "1.5"},
                "X": {"v": "9"},
                "d": day.isoformat(),
            },
            {"d": day.isoformat(), series_id: (None, {}, "2.0", [1])[rng.integers(4)]},
            (None, 7, "text", [], {})[rng.integers(5)],
        )
        return variants[rng.integers(len(variants))]

    rows = []
    for series_id in [
        name for name in _make_series_ids() if name and name != "M102.yield_5y"
    ]:
        for dates in (_make_feed_dates(), _make_feed_dates()[:-20:-1] * 2):
            values = _walk(rng, len(dates), 2, 0.03, 2)
            elements = [
                make_element(series_id, day, value) for day, value in zip(dates, values)
            ]
            rows.append(
                (series_id, 200, json.dumps({"observations": elements}, indent=1))
            )
    valid = '{"observations":[{"d":"2024-06-03","M102.yield_5y":{"v":3.10}}]}'
    bad_bodies = (
        None,
        "",
        "<html>",
        valid[:-2],
        valid + "x",
        valid + valid,
        f"[{valid}]",
        "null",
        "7",
    )
    bad_bodies += (
        valid.replace('"', "'"),
        "{}",
        '{"observations":null}',
        '{"observations":[]}',
    )
    bad_bodies += ('{"observations":{"d":"2024-06-03"}}', '{"observations":"none"}')
    rows += [("M102.yield_5y", 200, body) for body in bad_bodies]
    rows += [("M102.yield_5y", status, valid) for status in (None, 400, 503)]
    rows.append(("other", 399, valid))
    responses = [
        (
            i * 2**40,
            series_id,
            datetime(2024, 6, 1 + i % 3),
            date.min,
            date.max,
            *response,
        )
        for i, (series_id, *response) in enumerate(rows, start=-5)
    ]
    return responses + responses[::7]


def _make_quotes(rng):
    rows = []
    lengths = {SKEWED_SERIES: 900, "M101.yield_2y": 300, "M101.yield_10y": 300, "": 1}
    for series_id in _make_series_ids():
        n = lengths.get(series_id, 45)
        # The first quotes fall in the DST gap of the test session's time zone.
        minutes = np.cumsum(rng.choice([0, 0, 0, 0.25, 1, 5, 30, 30.5, 60], n))
        minutes[n // 3 : 2 * n // 3] = minutes[n // 3]
        prices = _walk(rng, n, 2, 0.004, 3)
        prices[n // 2 : n // 2 + 120] = prices[n // 2]
        prices = _inject_bad_values(
            rng, prices, 0 if series_id == "M102.fx_rate" else 0.02
        )
        if n > 100:
            prices[:2], prices[20:28] = [None] * 2, [NAN] * 8
        for minute, price in zip(minutes.tolist(), prices):
            quoted_at = datetime(2024, 3, 10, 1, 30) + timedelta(minutes=minute)
            delay = timedelta(minutes=int(rng.choice([0] * 12 + [10, 11, 45, 2000])))
            rows.append((series_id, quoted_at, price, quoted_at + delay))
    rows_by_arrival = sorted(rows, key=lambda row: row[-1])
    quotes = [(i * 10**9, *row) for i, row in enumerate(rows_by_arrival, start=-100)]
    return quotes + quotes[::13] + quotes[500:501] * 200
