"""Validate job output files by reading them without Spark, as downstream consumers would."""

import csv
import json
from datetime import date
from itertools import groupby

import pandas as pd
import pytest

from curvewright.plans import feeds, panels, sql
from tests.odd_tables import MARKET_NAMES
from tests.support import run_sql


def current(output_path):
    """Return the directory of an output's current version, according to the latest manifest."""
    manifest = json.loads(max(output_path.parent.glob("manifests/*.json")).read_text())
    return output_path.parent / manifest["outputs"][output_path.name]["folder"]


def read_json_lines(output_path):
    texts = (
        path.read_text(encoding="utf-8") for path in current(output_path).glob("*.json")
    )
    return [json.loads(line) for text in texts for line in text.splitlines()]


def read_dated_csv_rows(output_path):
    """Read all rows, asserting that obs_date is each file's first column and sorted per market."""
    all_rows = []
    for path in current(output_path).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file)
            rows = sorted(reader, key=lambda row: row["market_id"])
            assert reader.fieldnames[0] == "obs_date"
        for _, market_rows in groupby(rows, key=lambda row: row["market_id"]):
            dates = [row["obs_date"] for row in market_rows]
            assert dates == sorted(dates)
        all_rows += rows
    return all_rows


def test_market_names_round_trip_through_csv_export(spark, odd_dir, tmp_path):
    for _ in range(2):
        exported_df = panels.sink_csv(spark, odd_dir, output_dir=str(tmp_path))
    rows = read_dated_csv_rows(tmp_path / "panel_export" / "panels")
    assert (
        len(rows) == exported_df.count() == len(run_sql("FROM market_panel", odd_dir))
    )
    assert {row["market_name"] for row in rows} == set(MARKET_NAMES)


def test_rejected_elements_are_quarantined_with_raw_text(spark, odd_dir, tmp_path):
    elements = feeds.clean_observations(spark, odd_dir, output_dir=str(tmp_path))
    quarantine = pd.read_parquet(max(tmp_path.glob("elements-*")) / "area=quarantine")
    assert (
        len(quarantine) == elements.where("verdict NOT IN ('ok', 'not_finite')").count()
    )
    assert set(quarantine["verdict"]) == {"bad_date", "missing_value", "bad_value"}
    assert {"3,10", "3.10%"} <= set(quarantine["raw_value"])
    assert "pending" in set(quarantine["raw_date"])
