"""Test the text array helpers against pure Python, plus the batch and DataFrame helpers."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, when

from curvewright.llm import frames
from curvewright.llm.texts import ALPHANUMERIC, NON_SPACE, Texts, hash_ngrams

TEXTS = st.lists(st.none() | st.text("ab \n.é\x00", max_size=40), max_size=6)
QUICK_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@QUICK_SETTINGS
@given(TEXTS)
def test_tokens_do_not_cross_text_boundaries(texts):
    tokens = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).words(
        ALPHANUMERIC
    )
    expected = [re.findall("[abé]+", text or "") for text in texts]
    token_ids, vocabulary = tokens.numbered()
    assert tokens.counts.tolist() == [len(words) for words in expected]
    assert [word.decode() for word in vocabulary.take(token_ids).to_pylist()] == sum(
        expected, []
    )


@QUICK_SETTINGS
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, size):
    tokens = Texts.of(pa.array(texts, pa.string())).words(NON_SPACE)
    hashes, _ = hash_ngrams(tokens.hashes(), tokens.counts, size)
    tokenized = [words for words in ((text or "").split() for text in texts) if words]
    ngrams = [
        tuple(words[n : n + size])
        for words in tokenized
        for n in range(max(len(words) - size + 1, 1))
    ]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_split_batch_respects_size_limit_and_preserves_rows():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (10, 5000, 10, 10, 400, 400, 400)]}
    )
    slices = list(frames.split_batch(batch, 1000))
    assert pa.Table.from_batches(slices).to_pylist() == batch.to_pylist()
    assert all(
        len(batch_slice) == 1 or batch_slice.nbytes <= 1000 for batch_slice in slices
    )


def test_filter_on_batch_column_evaluates_udf_once(spark, capsys):
    doubled_df = frames.with_batch_columns(
        spark.range(5), ["id"], lambda ids: {"x": 2 * np.array(ids)}, "x long"
    )
    doubled_df.where("x > 4").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert doubled_df.where("x > 4").collect() == [(3, 6), (4, 8)]


def test_group_aggregates_are_added_once_to_each_row_of_skewed_key(spark):
    skewed_df = spark.range(3000).withColumn(
        "key", when(col("id") < 2000, -1).otherwise(col("id"))
    )
    aggregates = [count("*").alias("n")]
    results = frames.with_group_aggregates(
        skewed_df, "key", "id", aggregates, col("n") > 1
    ).collect()
    assert sorted(results) == [(-1, row_id, 2000) for row_id in range(2000)]
