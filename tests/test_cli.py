"""Tests for the CLI and the Spark session's shared directory."""

import gc
import time
from datetime import date
from types import SimpleNamespace

import pandas as pd
import pytest

from curvewright import cli, session
from curvewright.sources.folders import list_file_names


def test_runs_job_with_options_and_saves_result(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "load_series",
            odd_dir,
            "--start=2024-06-03",
            "--end=2024-06-04",
            "--save",
            output_path,
        ]
    )
    assert set(pd.read_parquet(output_path)["obs_date"]) == {
        date(2024, 6, 3),
        date(2024, 6, 4),
    }


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


def test_rejects_unsupported_job_option():
    with pytest.raises(SystemExit):
        cli.main(["feed_health", "somewhere", "--as-of", "2024-06-30"])


def test_unreferenced_checkpoint_is_cleaned_up(spark):
    def list_checkpoints():
        return set(list_file_names(spark, spark.sparkContext.getCheckpointDir()))

    session.get_shared_dir(spark)
    existing_checkpoints = list_checkpoints()
    df = session.checkpoint(spark.range(10))
    first_checkpoint = list_checkpoints() - existing_checkpoints
    df = session.checkpoint(df.where("id < 5")).selectExpr("sum(id)")
    deadline = time.monotonic() + 60
    while first_checkpoint & list_checkpoints() and time.monotonic() < deadline:
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(0.5)
    assert first_checkpoint and not first_checkpoint & list_checkpoints()
    assert df.first()[0] == 10


def fake_session(master, settings):
    """Stub a session for resolving the shared directory. The master and paths are placeholders."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_uses_configured_shared_dir():
    spark = fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert session.make_unique_path(spark, "daily").startswith("hdfs:///shared/daily-")


def test_cluster_requires_shared_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(fake_session("yarn", {}))
