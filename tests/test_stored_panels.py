"""Tests for comparing and joining stored tables that are bucketed by market."""

import pyarrow.parquet as pq
import pytest

from curvewright.plans.stored_panels import store_by_market, stored_breaks
from tests.support import day, make_df, make_panel_rows


def test_reconciles_panels_written_by_another_session(spark, tmp_path):
    log = make_panel_rows(1, fx_rate=[1, 2, 0, 3, 4, None, None, 5]) + make_panel_rows(
        2, yield_2y=[1]
    )
    provider = make_panel_rows(1, fx_rate=[1, 2.5, 0, 1, None, None, 7, 5])
    # The third date is missing from both panels; the last date is only in the log panel.
    del log[2], provider[7], provider[2]
    location = tmp_path / "it's stored"
    log, provider = (
        make_df(spark, "market_panel", rows[::-1]) for rows in (log, provider)
    )
    store_by_market(spark, str(location), 3, log=log, provider=provider)

    assert sorted(stored_breaks(spark.newSession(), str(location)).collect()) == [
        (1, "fx_rate", day(1), day(3), "differs", 2, 2.0),
        (1, "fx_rate", day(4), day(4), "log_only", 1, None),
        (1, "fx_rate", day(6), day(6), "provider_only", 1, None),
        (1, "fx_rate", day(7), day(7), "log_only", 1, None),
        (2, "yield_2y", day(0), day(0), "log_only", 1, None),
    ]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    files = list(location.glob("log/*/*.parquet"))
    assert 1 <= len(files) <= 3
    for arrow_table in map(pq.read_table, files):
        assert arrow_table == arrow_table.sort_by(
            [("market_id", "ascending"), ("obs_date", "ascending")]
        )
