"""Test ingestion of provider response files. All bodies, valid and malformed, are synthetic."""

import pyarrow.parquet as pq

from curvewright.plans import sql
from curvewright.plans.feeds import ingest_reply_files
from curvewright.sources.editions import VersionedStore
from curvewright.sources.reply_files import read_response_files
from curvewright.sources.tables import table_path
from tests.support import assert_same_rows, day, run_sql, session_with

BODY = """{"observations": [
    {"d": "2024-01-02", "é": {"v": 1.50}, "B": null},
    {"d": "2024-01-02", "é": {"v": "9", "v": "2.5"}},
    {"d": "2024-01-03", "é": {"v": "NaN"}},
    {"d": "2024-01-01", "é": {"v": " 0 "}},
    {"d": "2024-01-04"}, 7
]}""".encode()


def ingest(spark, tmp_path, bodies, **options):
    input_dir = tmp_path / "as they came 100%"
    input_dir.mkdir()
    for name, body in bodies.items():
        (input_dir / name).parent.mkdir(exist_ok=True)
        (input_dir / name).write_bytes(body)
    registry_df = ingest_reply_files(
        spark, str(input_dir), output_dir=str(tmp_path), **options
    )
    return (
        sorted(registry_df.collect()),
        VersionedStore(spark, f"{tmp_path}/reply_files").current(),
    )


def test_registers_all_files_and_reports_unreadable_files(spark, tmp_path):
    unreadable_files = {
        "2.json": b"",
        "3.json": BODY[:-1],
        "4.json": BODY.decode().encode("latin-1"),
        "day 2/a+b %20.txt": b"",
    }
    other_files = {
        "-1.json": BODY,
        "day 2/5": b'{"observations": [{"d": 1}]}',
        "_6.json": b"{",
    }
    registry, published = ingest(spark, tmp_path, unreadable_files | other_files)
    empty_stats = 0, 0, None, None, None
    assert registry == [
        ("-1.json", -1, "B", "loaded", len(BODY), 1, 0, None, None, None),
        ("-1.json", -1, "é", "loaded", len(BODY), 4, 3, day(0), day(1), 2.5),
        ("2.json", 2, "", "unreadable", 0, *empty_stats),
        ("3.json", 3, "", "unreadable", len(BODY) - 1, *empty_stats),
        ("4.json", 4, "", "unreadable", len(BODY) - 4, *empty_stats),
        ("day 2/5", 5, "", "no_series", 28, *empty_stats),
        ("day 2/a+b %20.txt", None, "", "unreadable", 0, *empty_stats),
    ]
    expected_sizes = {name: len(body) for name, body in unreadable_files.items()}
    assert dict(published.read("unreadable_files").collect()) == expected_sizes


def test_raw_observations_from_files_match_payload_table(spark, odd_dir, tmp_path):
    bodies = {
        str(row["payload_id"]): row["body_text"].encode()
        for row in pq.read_table(table_path(odd_dir, "feed_payloads")).to_pylist()
        if row["body_text"] is not None and (row["http_status"] or 400) < 400
    }
    raw_df = (
        ingest(spark, tmp_path, bodies)[1].read("raw_observations").drop("file_name")
    )
    assert_same_rows(
        raw_df, run_sql(sql.build_query("scan_observations_json"), odd_dir)
    )


def test_outputs_are_empty_when_no_files_match(spark, tmp_path):
    registry, published = ingest(spark, tmp_path, {"notes.txt": b"x"}, pattern="*.json")
    assert registry == [] and all(
        published.read(name).isEmpty() for name in published.outputs
    )


def test_small_files_are_batched_without_driver_side_listing(spark, tmp_path):
    for payload_id in range(600):
        (tmp_path / f"{payload_id}.json").write_text("{}")
    files_df = read_response_files(spark, str(tmp_path))
    assert sorted(row.payload_id for row in files_df.collect()) == list(range(600))
    assert files_df.inputFiles() == []
    assert files_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_local_and_viewfs_reads_return_same_rows(spark, tmp_path):
    expected_files = ["1.json", "a/b c/2.txt", "_day=1/3.json"]
    for size, name in enumerate(
        [*expected_files, "_x/4.json", ".5.json", "6.csv", "7.json.bak"]
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(BODY[:size])
    local_df = read_response_files(spark, str(tmp_path), "*.{json,txt}")
    assert {row.file_name for row in local_df.collect()} == set(expected_files)
    with session_with(
        spark, {"fs.viewfs.mounttable.bodies.link./in": tmp_path.as_uri()}
    ):
        assert_same_rows(
            local_df, read_response_files(spark, "viewfs://bodies/in", "*.{json,txt}")
        )
