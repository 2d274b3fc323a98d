"""Test aggregation over mostly small groups, and the scratch table it reads from."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from curvewright.llm import frames
from curvewright.llm.groups import scratch_table, with_small_group_aggregates


@pytest.mark.parametrize("hot_rows", [0, 1000])
def test_salts_only_hot_keys_without_changing_aggregates(spark, capsys, hot_rows):
    df = spark.range(3001).selectExpr("id", f"if(id < {hot_rows}, 0, id div 2) AS key")
    aggregates = {"first": F.min("id"), "size": count("*")}
    result_df = with_small_group_aggregates(
        df, ["key"], "id", aggregates, col("size") > 1
    )
    result_df.explain()
    assert ("salt" in capsys.readouterr().out) == bool(hot_rows)
    assert sorted(result_df.select("id", *aggregates).collect()) == [
        (i, 0, hot_rows) if i < hot_rows else (i, i - i % 2, 2) for i in range(3000)
    ]


@pytest.mark.parametrize(
    ("tasks", "salts"), [(4, 64), (256, 64), (257, 128), (4000, 1024)]
)
def test_salt_count_scales_with_partitions_and_only_used_salts_are_exploded(
    spark, monkeypatch, tasks, salts
):
    monkeypatch.setattr(frames, "shuffle_partitions", lambda spark: tasks)
    df = spark.range(20_100).selectExpr("id", "if(id < 20000, 0, id div 2) AS key")
    salted_df = frames.with_salt(df, "id")
    exploded_rows = frames.explode_salts(
        salted_df.groupBy("key").agg(frames.collect_salts(salted_df))
    ).collect()
    assert sorted(exploded_rows) == sorted(
        salted_df.select("key", "salt").distinct().collect()
    )
    assert sum(row.key == 0 for row in exploded_rows) == salts

    result_df = frames.with_group_aggregates(
        df, "key", "id", [count("*").alias("n")], lit(True)
    )
    assert sorted(result_df.groupBy("n").count().collect()) == [
        (2, 100),
        (20_000, 20_000),
    ]


def test_scratch_table_cleans_up_only_its_own_directory(spark):
    with scratch_table(spark.range(3)) as outer_df:
        with scratch_table(spark.range(5)) as inner_df:
            inner_dir = Path(urlsplit(inner_df.inputFiles()[0]).path).parent
            assert inner_df.count() == 5 and inner_dir.exists()
        assert outer_df.count() == 3 and not inner_dir.exists()
