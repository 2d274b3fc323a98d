"""Helpers for building small tables and comparing results."""

import inspect
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curvewright.cli import discover_jobs
from curvewright.schema import SERIES, TABLES
from curvewright.sources.tables import table_path

FIRST_DAY = date(2024, 1, 1)
BASE_TIMESTAMP = datetime(2024, 6, 17)

# Jobs run up to the current date by default. The sample tables and SQL use these fixed dates.
AS_OF = date(2024, 6, 30)
SAMPLE_DATES = {
    "as_of": AS_OF,
    "end": AS_OF,
    "build_before": date(2024, 6, 1),
    "as_of_dates": list(pd.date_range("2020-01-01", AS_OF, freq="QE").date),
}

Rows = DataFrame | pd.DataFrame | pa.Table


@contextmanager
def session_with(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``FIRST_DAY``."""
    return FIRST_DAY + timedelta(days=offset)


def timestamp_at(minutes: float) -> datetime:
    """Return ``BASE_TIMESTAMP`` plus the given number of minutes."""
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLES.get(schema, schema)
    )


def write_tables(folder: Path, **tables) -> str:
    """Write each input table's tuples to ``folder`` as Parquet. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table into pandas, replacing infinities with NaN."""
    return pd.read_parquet(table_path(data_dir, name)).replace(
        [np.inf, -np.inf], np.nan
    )


def read_market_histories(data_dir: str) -> dict[int, pd.DataFrame]:
    """Read each market's panel in date order, adding ``spread`` and ``move`` (daily log return)."""
    histories = {}
    for market_id, pdf in read_pandas(data_dir, "market_panel").groupby("market_id"):
        pdf = pdf.sort_values("obs_date", ignore_index=True)
        ratio = pdf["fx_rate"] / pdf["fx_rate"].shift()
        histories[market_id] = pdf.assign(
            spread=(pdf["yield_10y"] - pdf["yield_2y"]) * 100,
            move=np.log(ratio.where((ratio > 0) & np.isfinite(ratio))),
        )
    return histories


def make_panel_rows(market_id: int = 1, **columns) -> list[tuple]:
    """Build panel rows for one market on consecutive days. Omitted series are null."""
    length = len(next(iter(columns.values())))
    series = [columns.get(name, [None] * length) for name in SERIES]
    return [
        (
            market_id,
            day(offset),
            *(None if value is None else float(value) for value in values),
        )
        for offset, values in enumerate(zip(*series, strict=True))
    ]


def make_panel_df(spark: SparkSession, **columns) -> DataFrame:
    """Build a panel DataFrame for one market."""
    return make_df(spark, "market_panel", make_panel_rows(**columns))


def collect_column(df: DataFrame, name: str, order: str = "obs_date") -> list:
    """Collect one column's values, sorted by the ``order`` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: Rows, expected: Rows, rtol: float = 1e-7, atol: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order. Null and NaN are distinct."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    expected = expected.cast(
        pa.schema([field.with_nullable(True) for field in actual.schema])
    )
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    float_cols = [name for name in actual.column_names if name not in exact_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols + float_cols:
        left, right = actual[name], expected[name]
        is_equal = left.is_null().to_numpy() & right.is_null().to_numpy()
        if name in exact_cols:
            is_equal |= left.to_numpy() == right.to_numpy()
        else:
            is_equal |= np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=rtol, atol=atol
            )
        mismatches = np.flatnonzero(~is_equal)
        assert not len(mismatches), (
            f"{name} differs on {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _as_arrow(rows: Rows) -> pa.Table:
    if isinstance(rows, DataFrame):
        return rows.toArrow()
    if isinstance(rows, pd.DataFrame):
        return pa.Table.from_pandas(rows, preserve_index=False)
    return rows
