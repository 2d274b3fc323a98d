"""Tests that analyses accept custom key columns and treat each composite key as a separate market."""

import pytest
from pyspark.sql.functions import col, floor, pmod

from curvewright.operators.cross_market import cross_market_table
from curvewright.operators.curve import curve_table
from curvewright.operators.fx import fx_table, vol_quartiles
from curvewright.operators.quality import outlier_cells
from curvewright.operators.timeline import Timeline
from curvewright.plans.inputs import read_panel
from tests.support import assert_same_rows

BY_DESK_AND_BOOK = Timeline(("desk", "book"), "day")


@pytest.mark.parametrize(
    "analyse",
    [curve_table, fx_table, vol_quartiles, cross_market_table, outlier_cells],
)
def test_supports_composite_key_and_custom_date_column(spark, odd_dir, analyse):
    panel_df = read_panel(spark, odd_dir)
    key_columns = {"desk": floor(col("market_id") / 4), "book": pmod("market_id", 4)}
    rekeyed_df = (
        panel_df.withColumns(key_columns)
        .drop("market_id")
        .withColumnRenamed("obs_date", "day")
    )
    actual_df = (
        analyse(rekeyed_df, timeline=BY_DESK_AND_BOOK)
        .withColumn("market_id", col("desk") * 4 + col("book"))
        .withColumnRenamed("day", "obs_date")
    )
    expected_df = analyse(panel_df).drop("counts")
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)
