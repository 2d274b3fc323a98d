"""Test rendezvous hashing: weights, rebalancing, slots and parity with a Python reference."""

import math
import zlib
from collections import Counter

import pandas as pd
import pytest
import xxhash
from pyspark.sql.functions import col, lit, spark_partition_id, when

from curvewright.llm import queries, sharding
from tests.llm import corpus

SPARK_HASH_SEED = 42


def reference_shard(key, weights):
    key_hash = xxhash.xxh64_intdigest(str(key).encode(), SPARK_HASH_SEED).to_bytes(
        8, "little"
    )
    seed = xxhash.xxh64_intdigest(key_hash, SPARK_HASH_SEED)

    def score_shard(shard):
        bits = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 12
        return -math.log((bits + 0.5) / 2**52) / weights[shard]

    return min(weights, key=score_shard)


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert corpus.to_multiset(rows, "shard", "slot") == Counter(expected_slots)


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {3: 1, 7: 2, 8: 0, 20: 5}
    counts_df = (
        spark.range(80_000).groupBy(sharding.shard_for_key("id", weights)).count()
    )
    assert dict(counts_df.collect()) == pytest.approx(
        {3: 10_000, 7: 20_000, 20: 50_000}, rel=0.03
    )


@pytest.mark.parametrize(
    "change, end, share",
    [({8: 1}, "to", 1 / 9), ({2: 0}, "from", 1 / 8), ({2: 3}, "to", 0.175)],
)
def test_rebalancing_only_moves_records_to_or_from_changed_shard(
    spark, change, end, share
):
    old_weights = sharding.equal_shard_weights(8)
    moved_df = sharding.find_moved_records(
        spark.range(40_000), "id", old_weights, old_weights | change
    )
    ((shard, count),) = moved_df.groupBy(f"{end}_shard").count().collect()
    assert shard in change and count == pytest.approx(40_000 * share, rel=0.05)


def test_slot_assignment_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(0, 9000, 1, 4).select(
        when(col("id") < 8000, 7).alias("key")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sharded = sharding.assign_shards(
            skewed_df, "key", sharding.equal_shard_weights(4)
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sharded = sharded.withColumn("task", spark_partition_id()).collect()
    assert_contiguous_slots(sharded)
    assert len(corpus.to_multiset(sharded, "key", "shard")) == 2
    assert max(corpus.to_multiset(sharded, "task").values()) < 4000


def test_handles_edge_case_rows_and_column_collisions(spark):
    docs_df = corpus.with_collision_columns(
        corpus.make_documents_df(spark, corpus.make_edge_case_rows())
    )
    colliding_df = docs_df.withColumns({"shard": lit("x"), "Slot": lit("y")})
    sharded = sharding.assign_shards(
        colliding_df, "doc_id", sharding.equal_shard_weights(3)
    ).collect()
    corpus.assert_collision_columns_preserved(sharded)
    assert corpus.to_multiset(sharded, "doc_id", "text") == Counter(
        corpus.make_edge_case_rows()
    )
    assert_contiguous_slots(sharded)


def test_accepts_empty_input_and_rejects_invalid_weights(spark):
    assert sharding.assign_shards(spark.range(0), "id", {0: 1}).collect() == []
    for weights in ({}, {0: 0}, {0: 1, 1: -1}, {0: math.nan}):
        with pytest.raises(ValueError, match="weights"):
            sharding.shard_for_key("id", weights)


def test_output_is_partitioned_by_shard(spark, tmp_path):
    weights = {0: 1, 1: 2}
    sharding.write_shards(spark.range(100), "id", weights, str(tmp_path / "shards"))
    shard_pdf = pd.read_parquet(tmp_path / "shards" / "shard=1").sort_values("slot")
    assert list(shard_pdf["id"]) == [
        key for key in range(100) if reference_shard(key, weights) == 1
    ]


def test_job_matches_reference_and_uses_no_python_udfs(spark, sample_dir, capsys):
    expected, shard_sizes = [], Counter()
    for row in corpus.table(sample_dir, "documents").sort_by("doc_id").to_pylist():
        data = row["text"].encode()
        shard, new_shard = (
            reference_shard(row["doc_id"], sharding.equal_shard_weights(n))
            for n in (16, 17)
        )
        record = row["doc_id"], len(data) + 1, zlib.crc32(data)
        expected.append((*record, "key", shard, shard_sizes[shard], new_shard))
        shard_sizes[shard] += 1
    shards_df = queries.document_shards(spark, sample_dir)
    assert sorted(shards_df.collect()) == expected
    shards_df.explain()
    assert "Python" not in capsys.readouterr().out
