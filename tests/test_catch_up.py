"""Stored tables resume from their own progress, and serve ranges from the months they span."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from curvewright.plans import catch_up, incremental, sql
from curvewright.plans.catch_up import MonthlyStore
from curvewright.sources import editions
from curvewright.sources.stored import BatchLog
from tests.odd_tables import make_edge_case_rows
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    run_sql,
    session_with,
    write_tables,
)

JAN_30, JAN_31, FEB_1, MAR_1 = (
    date(2024, *day) for day in ((1, 30), (1, 31), (2, 1), (3, 1))
)


@pytest.fixture
def deliver(tmp_path):
    """Add a file of records to the log; those without a time of receipt get one."""

    def add(name, *records):
        path = tmp_path / "observations.parquet" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        rows = [(*record, datetime(2024, 3, 2))[:5] for record in records]
        pq.write_table(make_arrow_table("observations", rows), path)

    return add


@pytest.fixture
def store(spark, tmp_path):
    return MonthlyStore(spark, str(tmp_path / "store"))


def list_value_files(tmp_path):
    return set((tmp_path / "store" / "values").glob("**/*.parquet"))


def test_the_ledger_of_late_repeated_and_missing_deliveries(store, deliver, tmp_path):
    first = (10, "a", JAN_31, 1.0), (20, "a", FEB_1, 2.0), (30, "b", FEB_1, math.nan)
    deliver("one", *first, first[0], (40, "a", None, 5.0), (50, "a", MAR_1, None))
    store.catch_up(str(tmp_path))
    deliver("two [1]", first[1], (60, "a", JAN_31, 1.0), (70, "b", FEB_1, math.inf))
    deliver("skipped day/three", (80, "a", FEB_1, 4.0), (90, "a", JAN_30, 8.0))
    store.catch_up(str(tmp_path))
    written = list_value_files(tmp_path)
    # This id lies between the two writes of its date, so it is taken but loses.
    deliver("one", *first, (55, "a", JAN_31, 9.0))
    for _ in range(2):
        store.catch_up(str(tmp_path))

    assert sorted(store.ledger().collect()) == [
        (1, "2024-01", 1, 0, 1, 0, 1, 1.0),
        (1, "2024-02", 2, 0, 2, 0, 2, 2.0),
        (1, "2024-03", 1, 1, 0, 0, 0, 0.0),
        (1, "all", 5, 2, 3, 0, 3, 3.0),
        (1, "undated", 1, 1, 0, 0, 0, 0.0),
        (2, "2024-01", 2, 0, 1, 0, 2, 9.0),
        (2, "2024-02", 2, 0, 0, 1, 2, 4.0),
        (2, "all", 4, 0, 1, 1, 4, 13.0),
        (3, "2024-01", 1, 0, 0, 0, 2, 9.0),
        (3, "all", 1, 0, 0, 0, 4, 13.0),
        (4, "all", 0, 0, 0, 0, 4, 13.0),
    ]
    assert list_value_files(tmp_path) == written
    assert sorted(store.read(JAN_31, FEB_1, ["a"]).collect()) == [
        ("a", JAN_31, 1.0),
        ("a", FEB_1, 4.0),
    ]


def test_a_run_that_fails_after_writing_everything_counts_for_nothing(
    store, deliver, tmp_path
):
    def fail(*arguments):
        raise OSError("made-up failure")

    deliver("one", (1, "a", JAN_31, 1.0), (2, "a", FEB_1, 2.0))
    store.catch_up(str(tmp_path))
    deliver("two", (3, "a", FEB_1, 3.0))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(editions, "write_text", fail)
        store.catch_up(str(tmp_path))
    assert store.read(FEB_1, FEB_1).collect() == [("a", FEB_1, 2.0)]

    before = list_value_files(tmp_path)
    store.catch_up(str(tmp_path))
    assert max(store.ledger().collect()) == (2, "all", 1, 0, 0, 1, 2, 4.0)
    assert {path.parent.name for path in list_value_files(tmp_path) - before} == {
        "period_name=2024-02"
    }


def test_changes_between_any_two_runs_come_from_the_rewritten_months(
    store, deliver, tmp_path
):
    deliveries = [
        [
            (1, "a", JAN_31, 1.0),
            (2, "a", FEB_1, 2.0),
            (3, "b", FEB_1, 3.0),
            (4, "c", FEB_1, 4.0),
        ],
        [(5, "a", FEB_1, 9.0), (6, "b", FEB_1, math.nan), (7, "c", FEB_1, 4.0)],
        [(8, "a", FEB_1, 2.0), (9, "a", MAR_1, math.inf)],
    ]
    for number, records in enumerate(deliveries):
        deliver(str(number), *records)
        store.catch_up(str(tmp_path))

    spoilt = "b", FEB_1, "changed", 3.0, None, 6
    assert sorted(store.changes(1, 2).collect()) == [
        ("a", FEB_1, "changed", 2.0, 9.0, 5),
        spoilt,
    ]
    assert sorted(store.changes(1).collect()) == [
        ("a", MAR_1, "inserted", None, None, 9),
        spoilt,
    ]
    assert [row.change_kind for row in store.changes(0).collect()] == ["inserted"] * 5
    assert store.changes(3).collect() == []
    assert not any("=2024-01" in path for path in store.changes(1).inputFiles())
    assert sorted(row.record_id for row in store.values(run_no=2).collect()) == [
        1,
        5,
        6,
        7,
    ]
    with pytest.raises(FileNotFoundError, match="number 4"):
        store.changes(4)

    under_way = store.runs.draft()
    under_way.write("values", store.values(), partition_by=["period_name"])
    februaries = [
        f"{store.runs.numbered(n).folder('values')}/period_name=2024-02" for n in (1, 2)
    ]
    assert [store.superseded_folders(n) for n in (1, 2, 9)] == [
        februaries,
        februaries[:1],
        [],
    ]


def test_only_stored_months_are_shuffled_again_and_checkpointed(
    store, deliver, tmp_path, monkeypatch
):
    def note_ids(rows):
        merged.append(sorted(row.record_id for row in rows.collect()))
        return checkpoint(rows)

    merged, checkpoint = [], catch_up.checkpoint
    monkeypatch.setattr(catch_up, "checkpoint", note_ids)
    first = (1, "a", JAN_31, 1.0), (3, "a", JAN_31, 2.0), (4, "a", JAN_31, None)
    deliver("one", *first, *first)
    store.catch_up(str(tmp_path))
    deliver("two", (2, "a", JAN_31, 9.0), (5, "b", JAN_31, 3.0), (6, "a", FEB_1, -0.0))
    deliver("three", (7, "b", FEB_1, 4.0), *[(8, "b", FEB_1, math.nan)] * 2)
    store.catch_up(str(tmp_path))

    assert merged == [[3, 5]]
    values = {row.record_id: str(row.obs_value) for row in store.values().collect()}
    assert values == {3: "2.0", 5: "3.0", 6: "0.0", 8: "None"}
    assert max(store.ledger().collect()) == (2, "all", 5, 0, 3, 0, 4, 5.0)


def test_new_months_are_sorted_a_few_files_to_a_task(spark, store, deliver, tmp_path):
    deliver(
        "years",
        *((n, "a", date(2020 + n // 12, 1 + n % 12, 1), 1.0) for n in range(24)),
    )
    with session_with(spark, {"spark.sql.files.maxPartitionBytes": "1g"}):
        store.catch_up(str(tmp_path))
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    tasks = [path.name.split("-")[1] for path in list_value_files(tmp_path)]
    assert (len(tasks), len(set(tasks))) == (24, 12)


def test_a_flood_of_undated_records_is_shared_by_the_tasks(
    spark, store, deliver, tmp_path
):
    deliver("flood", *[(number, "a", None, 1.0) for number in range(200)] * 2)
    store.catch_up(str(tmp_path))
    records = store.runs.current().read("records")
    assert len(records.inputFiles()) == spark.sparkContext.defaultParallelism
    assert max(store.ledger().collect()) == (1, "undated", 200, 200, 0, 0, 0, 0.0)


def test_a_range_opens_only_the_files_of_its_months(store, deliver, tmp_path):
    deliver(
        "year",
        *((month, "a", date(2023, month, 28), float(month)) for month in range(1, 13)),
    )
    store.catch_up(str(tmp_path))
    spring = store.read(date(2023, 3, 29), date(2023, 5, 28))
    assert sorted(row.obs_value for row in spring.collect()) == [4.0, 5.0]

    scan = spring._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "2023-03" in scan.metadata().apply("PartitionFilters")
    assert (
        scan.metrics().apply("numFiles").value(),
        len(list_value_files(tmp_path)),
    ) == (3, 12)


@pytest.mark.parametrize(
    "job", [incremental.observation_vintages, incremental.refresh_curve_table]
)
def test_undated_runs_equal_a_rebuild_despite_a_crash(
    spark, deliver, odd_dir, tmp_path, job
):
    def run():
        return job(spark, str(tmp_path), output_dir=str(tmp_path / "out")).drop(
            "change_kind"
        )

    def fail(*arguments):
        raise OSError("made-up failure")

    tables = make_edge_case_rows()
    catalog = make_arrow_table("series_catalog", tables["series_catalog"])
    pq.write_table(catalog, tmp_path / "series_catalog.parquet")
    deliver("first", *tables["observations"][0::3])
    run()
    deliver("second", *tables["observations"][1::3])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(BatchLog, "append", fail)
        run()
    deliver("third", *tables["observations"][2::3])
    result = run()
    assert_same_rows(
        result, run_sql(sql.build_query(job.__name__), odd_dir).select(result.columns)
    )


def test_merging_records_again_writes_no_row(spark, tmp_path):
    history = incremental.VintageStore(spark, str(tmp_path))
    rows = [
        (number, "a", JAN_31, number // 2 * 1.0, datetime(2024, 2, 1))
        for number in range(4)
    ]
    for _ in range(2):
        history.merge(make_df(spark, "observations", rows))
    for table, size in ((history.table, 2), (history.records, 4)):
        assert [row.version for row in table.read_with_version().collect()] == [
            0
        ] * size


def test_an_empty_log_gives_a_ledger_of_zeros(store, tmp_path):
    store.catch_up(write_tables(tmp_path))
    assert store.ledger().collect() == [(1, "all", 0, 0, 0, 0, 0, 0.0)]
