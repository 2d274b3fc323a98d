"""Tests that observation log jobs minimize shuffles and limit the number of keys per task."""

import pytest

from curvewright.operators import history
from curvewright.plans.inputs import read_catalog
from curvewright.sources import stored, tables
from tests.support import timestamp_at, day


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_backfill_pivots_series_before_exploding(spark, odd_dir):
    records_df = tables.read_table(spark, odd_dir, "observations")
    plan = get_executed_plan(
        history.backfill_reports(
            records_df, read_catalog(spark, odd_dir), [day(9), day(99)]
        )
    )
    assert "HashAggregate" in plan[plan.index("Generate") : plan.index("Exchange")]


MONTHLY_JOBS = [
    "stored_changes",
    "catch_up_load",
    "stored_lookback",
    "stored_series_range",
]
