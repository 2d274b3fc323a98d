"""Series lookup joins handle skewed keys without AQE and match the results of a regular join."""

import pytest
from pyspark.sql.functions import spark_partition_id

from curvewright.operators import lookups
from curvewright.operators.lookups import SeriesLookup
from curvewright.plans import sql
from tests.support import assert_same_rows, run_sql, session_with


@pytest.fixture
def no_broadcasts(monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", -1)


@pytest.fixture
def quotes(spark):
    series_id_expr = "CASE WHEN id % 10 > 0 THEN '0' WHEN id % 1000 > 0 THEN string(id) END AS series_id"
    return spark.range(0, 20_000, 1, 8).selectExpr("id AS quote_id", series_id_expr)


@pytest.fixture
def entries(spark):
    return spark.range(0, 20_000, 20).selectExpr(
        "string(id) AS series_id", "id AS market_id"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_series_is_split_across_partitions_without_aqe(
    spark, quotes, entries, no_broadcasts, how
):
    with session_with(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = SeriesLookup.of(entries, quotes).join(quotes, how)
        actual = joined_df.withColumn("task", spark_partition_id()).toArrow()
    assert actual["task"].to_pandas().value_counts(normalize=True).max() < 0.35
    assert_same_rows(
        actual.drop_columns("task"), quotes.join(entries, "series_id", how)
    )


def test_small_lookup_is_broadcast_without_shuffling_quotes(
    spark, quotes, entries, capsys
):
    with session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        SeriesLookup.of(entries, quotes).join(quotes).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_join_handles_empty_input_on_either_side(quotes, entries, no_broadcasts):
    assert SeriesLookup.of(entries, quotes.limit(0)).join(quotes.limit(0)).isEmpty()
    assert (
        SeriesLookup.of(entries.limit(0), quotes).join(quotes, "left").count() == 20_000
    )
