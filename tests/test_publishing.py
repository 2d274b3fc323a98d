"""A run is published atomically and records what it loaded.

All responses, including the malformed ones, are synthetic test data.
"""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import count, isnull, raise_error
from curvewright.plans import sql
from curvewright.sources.editions import VersionedStore
from curvewright.sources.tables import read_table
from tests.support import day, run_sql

CATALOG = [
    ("fx", 1, "fx_rate", None),
    ("twin", 1, "fx_rate", None),
    ("2y", 2, "yield_2y", None),
]


def make_response_row(
    payload_id, series_id, fetch_day_offset, *observations, status=200
):
    elements = [
        {"d": str(day(offset)), series_id: {"v": value}}
        for offset, value in observations
    ]
    fetched_at = datetime.combine(day(fetch_day_offset), datetime.max.time())
    body = json.dumps({"observations": elements})
    return payload_id, series_id, fetched_at, day(0), day(9), status, body


def test_publish_is_atomic_and_preserves_existing_files(spark, tmp_path):
    def publish(df):
        draft = store.draft()
        draft.write("ids", df, "json", [count("*").alias("n")])
        return draft.publish()

    store = VersionedStore(spark, str(tmp_path))
    unmanaged_file = tmp_path / "ids" / "notes.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("not ours")
    with pytest.raises(FileNotFoundError):
        store.current()

    publish(spark.range(1))
    with pytest.raises(Exception, match="made-up failure"):
        publish(spark.range(9).where(isnull(raise_error("made-up failure"))))
    previous_version = store.current()
    stale_draft = store.draft()
    publish(spark.range(5, 7))
    with pytest.raises(RuntimeError, match="Another run"):
        stale_draft.publish()

    current_version = store.current()
    assert (current_version.number, current_version.outputs["ids"]["metrics"]) == (
        2,
        {"n": 2},
    )
    assert sorted(current_version.read("ids").collect()) == [(5,), (6,)]
    assert previous_version.read("ids").collect() == [(0,)] and unmanaged_file.exists()
