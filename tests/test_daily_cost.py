"""Tests that the daily run minimizes sorts and computes only what its outputs need."""

import pytest
from pyspark.sql.functions import col, inline

from curvewright.operators import quality, rolling
from curvewright.operators.timeline import Timeline
from tests.support import assert_same_rows, make_panel_df, session_with


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_colocated_correlation_matches_window_version_across_batch_sizes(
    spark, batch_rows
):
    timeline = Timeline(("key",), "id")
    df = spark.range(1500).selectExpr(
        "id",
        "nullif(id % 5, 0) AS key",
        "CASE WHEN id = 100 THEN 1e12 WHEN id > 1200 THEN 0.1d ELSE 25000 + sin(id) END AS x",
        "if(id BETWEEN 500 AND 800 OR id % 11 = 0, NULL, cos(id * id)) AS y",
    )
    args = df.repartition(2, "key"), timeline, "r", "x", "y", 40, 5
    row_filter = col("id") % 3 > 0
    with session_with(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual_df = rolling.with_colocated_correlation(*args).where(row_filter)
        assert_same_rows(
            actual_df, rolling.with_rolling_correlation(*args).where(row_filter)
        )


def test_value_at_exactly_four_stddevs_is_not_an_outlier(spark):
    baseline = [6.25] + [6] * 31
    panel_df = make_panel_df(
        spark, policy_rate=[*baseline, 5.75], fx_rate=[*baseline, 5.74]
    )
    counts = quality.fill_and_count(panel_df).select(inline("counts")).collect()
    assert {row.series_name: row.outliers for row in counts if row.outliers} == {
        "fx_rate": 1
    }
