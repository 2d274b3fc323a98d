"""Five-stage pipeline that turns the ``documents`` table into tokenised training data.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. All stages except the last preserve their input columns.
Each inherits its operator's handling of nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from curvewright.llm import (
    bpe,
    decontamination,
    inputs,
    language,
    near_duplicates,
    passages,
)
from curvewright.session import make_unique_path
from curvewright.sources.deliveries import list_files
from curvewright.sources.folders import list_committed_dirs, writer_with_success_marker


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    If ``lang`` has no labels to train on, every document that contains a letter is kept.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    return language.keep_languages(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return near_duplicates.remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document, and drop documents left empty."""
    return passages.remove_repeated_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with an item in the ``benchmark`` table."""
    return decontamination.remove_contaminated(
        docs, inputs.read(spark, sf_dir, "benchmark")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ``ids``, ``n_tokens`` and round-trip ``decoded`` text."""
    return bpe.encode(docs, inputs.default_vocabulary_path(), round_trip=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage is checkpointed to Parquet and read back by the next, so losing an executor costs
    at most part of one stage. Every attempt writes to a new directory in ``output_dir/<stage>``,
    by default under the session's shared directory. A rerun with the same ``output_dir`` resumes
    after the last completed stage, or starts from scratch if the input files have changed.
    """
    output_dir = output_dir or make_unique_path(spark, "corpus")
    files = list_files(spark, sf_dir, "documents", "benchmark")
    fingerprint = files.agg(bit_xor(xxhash64(*files.columns))).first()[0] or 0
    prefix = f"input-{fingerprint % 2**64:016x}"
    docs = inputs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_dirs = list_committed_dirs(spark, f"{output_dir}/{name}/{prefix}-*")
        if not checkpoint_dirs:
            checkpoint_dirs = [make_unique_path(spark, prefix, f"{output_dir}/{name}")]
            writer_with_success_marker(stage(spark, docs, sf_dir)).parquet(
                checkpoint_dirs[0]
            )
        docs = spark.read.parquet(checkpoint_dirs[-1])
    return docs
