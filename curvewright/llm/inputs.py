"""Inputs for the corpus jobs: tables, the vocabulary file, and reference SQL for some results."""

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from curvewright.sources.tables import table_path

VOCABULARY_FILE = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def default_vocabulary_path() -> str:
    """Return the path of ``VOCABULARY_FILE`` under the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def reference_sql(job: str) -> str:
    """Load a job's DuckDB reference query, which ignores scalability and shares no code with it."""
    return (files(__package__) / f"{job}.sql").read_text(encoding="utf-8")
