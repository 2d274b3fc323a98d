"""Tests that upserts and appends are atomic and idempotent."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from curvewright.plans.incremental import CurveStore, ObservationStore
from curvewright.sources.stored import BatchLog, KeyedTable
from tests.support import collect_column, day, make_df

SCHEMA = "id int, amount bigint"


def make_amounts_df(spark, amounts_by_id):
    return make_df(spark, SCHEMA, amounts_by_id.items())


def write_uncommitted(df, path):
    """Write data files without a _SUCCESS marker to simulate a job failing during commit."""
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(str(path))


@pytest.mark.parametrize("max_deltas", [0, 2, 64])
def test_upsert_keeps_latest_value_per_key(spark, tmp_path, max_deltas):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], max_deltas=max_deltas)
    expected = {}
    for changes in ({1: 10, 2: 20}, {2: None, 3: 30}, {3: 31}, {}, {1: 11}):
        table.upsert(make_amounts_df(spark, changes))
        assert dict(table.read(before=table.version()).collect()) == expected
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())


def test_versioned_upsert_is_idempotent(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["id"], merge={"amount": F.sum("amount")}
    )
    applied = [
        table.upsert(make_amounts_df(spark, {1: 5}), version)
        for version in (0, 1, 1, 2)
    ]
    assert applied == [True, True, False, True]
    assert table.read().collect() == [(1, 15)]
    with pytest.raises(ValueError, match="checkpoint"):
        table.upsert(make_amounts_df(spark, {1: 5}), version=0)


def test_uncommitted_upsert_is_ignored_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(make_amounts_df(spark, {1: 10}))
    write_uncommitted(
        make_amounts_df(spark, {1: 11}), tmp_path / "0000000001-delta-abc"
    )
    assert table.read().collect() == [(1, 10)]
    table.upsert(make_amounts_df(spark, {1: 11, 2: 20}))
    assert sorted(table.read().collect()) == [(1, 11), (2, 20)]


def test_superseded_folders_from_previous_runs_are_listed_but_not_deleted(
    spark, tmp_path
):
    for amount in range(3):
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], max_deltas=0)
        table.upsert(make_amounts_df(spark, {1: amount}))
    (superseded,) = table.superseded_folders()
    assert "/0000000000-full-" in superseded


def test_compaction_limits_folder_count(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["id"], max_deltas=3)
    log = BatchLog(spark, str(tmp_path / "log"), SCHEMA, max_deltas=3)
    for batch_id in range(17):
        table.upsert(make_amounts_df(spark, {batch_id % 2: batch_id}), batch_id)
        log.append(make_amounts_df(spark, {batch_id: 0}), batch_id)
        assert len(list((tmp_path / "table").iterdir())) <= 5
    assert len(list((tmp_path / "log").iterdir())) == 5
    assert sorted(table.read().collect()) == [(0, 16), (1, 15)]
    assert sorted(table.read(before=16).collect()) == [(0, 14), (1, 15)]
    assert collect_column(log.read(), "id", order="id") == list(range(17))


def test_batch_log_contains_each_committed_batch_once(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    assert log.read().isEmpty()
    for batch_id in (0, 1, 1):
        log.append(make_amounts_df(spark, {batch_id: 5}), batch_id)
    write_uncommitted(make_amounts_df(spark, {2: 5}), tmp_path / "0000000002-delta-abc")
    assert sorted(log.read().collect()) == [(0, 5), (1, 5)]


def test_merge_reports_change_kind_per_observation(spark, tmp_path):
    store = ObservationStore(spark, str(tmp_path))
    for batch in ({0: 1.0, 1: 2.0, 2: None}, {1: None, 2: None, 3: 4.0}):
        rows = [("S", day(day_offset), value) for day_offset, value in batch.items()]
        store.merge(
            make_df(spark, "series_id string, obs_date date, obs_value double", rows)
        )
    assert [row[2:] for row in sorted(store.read().collect())] == [
        (1.0, 1.0, "kept"),
        (None, 2.0, "updated"),
        (None, None, "unchanged"),
        (4.0, None, "inserted"),
    ]
    assert store.table.read_with_version().where("version = 1").count() == 2


def test_correction_propagates_forward_and_rewrites_only_affected_rows(spark, tmp_path):
    yields = {"yield_2y": 2.0, "yield_10y": 1.0}
    entries = [
        (f"{market_id}{leg}", market_id, leg, None)
        for market_id in (1, 2)
        for leg in yields
    ]
    catalog_df = make_df(spark, "series_catalog", entries)
    store = CurveStore(spark, str(tmp_path))

    def refresh(first_id, records):
        rows = [
            (n, *record, datetime(2024, 2, 1))
            for n, record in enumerate(records, first_id)
        ]
        store.refresh(make_df(spark, "observations", rows), catalog_df)

    refresh(
        100,
        [(entry[0], day(n), yields[entry[2]]) for entry in entries for n in range(4)],
    )
    refresh(200, [("1yield_10y", day(2), 3.0)])
    market_df = store.read().where("market_id = 1")
    assert collect_column(market_df, "days_inverted") == [0, 1, 0, 1]
    assert collect_column(market_df, "change_kind") == [
        "unchanged",
        "unchanged",
        "updated",
        "updated",
    ]
    assert store.table.read_with_version().where("version = 1").count() == 2

    refresh(150, [("1yield_10y", day(2), 0.5)])
    assert store.table.read_with_version().where("version = 2").isEmpty()
