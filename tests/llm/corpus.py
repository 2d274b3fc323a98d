"""Synthetic test texts and edge-case rows that every corpus operator must handle."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from curvewright.llm import inputs
from curvewright.sources.tables import table_path
from tests.support import make_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zé".split()

# Column names that operators use internally, plus two that need quoting.
COLLISION_COLUMNS = (
    "result salt salts row row_key is_hit more hints repeater_id dropped_id accepted derived place "
    "part shift first n draw start end weight bucket node parent a.b `c`"
).split()


def words(seed: int, count: int, syllables: list[str] = SYLLABLES) -> list[str]:
    """Generate synthetic words. Different seeds share almost no word sequences."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(count)]


def generate_text(seed: int, count: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate a text of ``count`` synthetic words."""
    return " ".join(words(seed, count, syllables))


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, or from texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id bigint, text string", rows)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, wordless texts, duplicate rows and ids, and a multi-slice text."""
    return [
        (0, None),
        (1, ""),
        (2, " \t\r\n"),
        (3, "?! 42 ..."),
        (None, None),
        (None, generate_text(1, 80)),
        (4, generate_text(2, 80)),
        (4, generate_text(2, 80)),
        (5, generate_text(3, 80)),
        (5, generate_text(4, 80)),
        (-(2**63), "\x00 İß \U0001f600"),
        (2**63 - 1, generate_text(5, 200_000)),
    ]


def with_collision_columns(df: DataFrame) -> DataFrame:
    """Add ``COLLISION_COLUMNS`` as map columns, which can't be hashed, sorted or grouped."""
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in COLLISION_COLUMNS}
    )


def assert_collision_columns_preserved(rows: list) -> None:
    """Assert that the collected rows still have ``COLLISION_COLUMNS`` with unchanged values."""
    assert rows and all(
        row[name] == {name: 1} for row in rows for name in COLLISION_COLUMNS
    )


def to_multiset(rows, *names: str) -> Counter:
    """Count the collected rows by their values in the given columns."""
    return Counter(tuple(row[name] for name in names) for row in rows)


def splitmix64(value: int) -> int:
    """Compute one step of the SplitMix64 generator in pure Python."""
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def hashed(word: bytes) -> int:
    """Compute the models' word hash in pure Python."""
    total = 0
    for start in range(0, len(word), 8):
        block = int.from_bytes(word[start : start + 8].rjust(8, b"\0"), "little")
        total += splitmix64(block ^ (len(word) - start) * 0x9E3779B97F4A7C15)
    return total % 2**64


def table(data_dir: str, name: str) -> pa.Table:
    """Read a table from a data directory without Spark."""
    return pq.read_table(table_path(data_dir, name))


def run_sql(job_name: str, data_dir: str, *table_names: str) -> pa.Table:
    """Run the reference SQL for ``job_name`` in DuckDB and return the expected result."""
    with duckdb.connect() as connection:
        for table_name in table_names:
            connection.register(table_name, table(data_dir, table_name))
        return connection.sql(inputs.reference_sql(job_name)).to_arrow_table()
