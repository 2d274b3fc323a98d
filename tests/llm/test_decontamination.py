"""Test suffix-array decontamination against a brute-force search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from curvewright.llm import queries
from curvewright.llm.decontamination import (
    BLOCK_BYTES,
    longest_matches,
    mark_contamination,
    remove_contaminated,
)
from curvewright.llm.suffix_array import SuffixArray
from tests.llm import corpus
from tests.support import assert_same_rows, make_df


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def common_prefix_length(left, right):
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def brute_force_contamination(text, items, window):
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    longest_match = 0
    for item_id, item_words in (
        (item_id, split(item)) for item_id, item in items if split(item)
    ):
        size = min(window, len(item_words))
        for start in range(len(item_words) - size + 1):
            for offset in range(len(doc_words)):
                if (
                    length := common_prefix_length(
                        doc_words[offset:], item_words[start:]
                    )
                ) >= size:
                    hit_positions.update(range(offset, offset + size))
                    matched_ids.add(str(item_id))
                    longest_match = max(longest_match, length)
    return len(doc_words), sorted(hit_positions), sorted(matched_ids), longest_match


def generate_two_letter_texts(seed, count, max_words):
    rng = random.Random(seed)
    return [
        " ".join(rng.choices("aAb", k=rng.randint(3, max_words))) for _ in range(count)
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=30), min_size=1, max_size=4))
def test_suffixes_are_sorted(texts):
    index = SuffixArray(
        np.array(sum(texts, []), int), np.array([*map(len, texts)]), depth=100
    )
    suffixes = [index.tokens[start:].tolist() for start in index.order]
    assert suffixes == sorted(
        index.tokens[start:].tolist() for start in range(len(index.tokens))
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 60])
def test_mark_and_remove_match_brute_force_across_block_sizes(spark, block_bytes):
    texts = generate_two_letter_texts(1, 60, 30)
    items = list(enumerate(generate_two_letter_texts(2, 8, 14), start=6))
    docs_df = corpus.make_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, items)
    marked = mark_contamination(
        docs_df, benchmark_df, window=7, block_bytes=block_bytes
    ).collect()
    assert len(marked) == len(texts)
    for row in marked:
        hit_positions = [
            position for span in row.hit_spans for position in range(*span)
        ]
        expected = brute_force_contamination(row.text, items, 7)
        assert (row.n_words, hit_positions, row.item_ids, row.longest_match) == expected
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )
    clean = remove_contaminated(
        docs_df, benchmark_df, window=7, block_bytes=block_bytes
    ).collect()
    assert clean and sorted(clean) == sorted(
        row[:2] for row in marked if not row.contaminated
    )


def test_match_requires_ten_words_and_ignores_ascii_case_and_punctuation(spark):
    item = "one two three four five six seven eight nine tén eleven"
    texts = [
        "So: ONE, two; three-four five\nsix seven (eight) nine tén!",
        "one two three four five six seven eight nine TÉN",
        "two three four five six",
        "seven eight nine tén eleven",
    ]
    marked_df = mark_contamination(
        corpus.make_documents_df(spark, texts).coalesce(1),
        make_benchmark_df(spark, [(1, item)]),
    )
    assert [row.n_hit for row in sorted(marked_df.collect())] == [10, 0, 0, 0]


def test_longest_matches_and_first_locations_match_brute_force(spark):
    texts = generate_two_letter_texts(3, 12, 20)
    items = list(enumerate(generate_two_letter_texts(4, 3, 12)))
    expected = []
    for item_id, item in items:
        for start in range(len(split(item))):
            neg_length, *location = min(
                (
                    -common_prefix_length(split(text)[offset:], split(item)[start:]),
                    doc_id,
                    offset,
                )
                for doc_id, text in enumerate(texts)
                for offset in range(len(split(text)))
            )
            expected.append((str(item_id), start, -neg_length, *location))
    docs_df = corpus.make_documents_df(spark, texts).repartition(3)
    matches_df = longest_matches(
        docs_df, make_benchmark_df(spark, [*items, (9, "absent")])
    )
    assert sorted(matches_df.collect()) == expected


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = corpus.make_edge_case_rows()
    longest_doc_suffix = " ".join(rows[-1][1].split()[-3000:])
    items = [
        (1, None),
        (2, "--"),
        (None, "42"),
        (3, longest_doc_suffix),
        (3, longest_doc_suffix),
    ]
    collision_df = corpus.make_documents_df(spark, rows).withColumn("N_HIT", lit("x"))
    docs_df = corpus.with_collision_columns(collision_df)
    marked = mark_contamination(docs_df, make_benchmark_df(spark, items)).collect()
    corpus.assert_collision_columns_preserved(marked)
    assert len(marked) == len(rows)
    hits = {row.doc_id: (row.n_hit, row.item_ids) for row in marked if row.contaminated}
    assert hits == {3: (1, []), 2**63 - 1: (3000, ["3"])}
    clean_df = remove_contaminated(docs_df, make_benchmark_df(spark, items))
    assert (clean_df.columns, clean_df.count()) == (docs_df.columns, len(rows) - 2)


def test_handles_empty_inputs(spark):
    assert mark_contamination(
        corpus.make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    docs_df = corpus.make_documents_df(spark, ["a", None])
    assert remove_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 2
    assert longest_matches(docs_df, make_benchmark_df(spark, [])).collect() == []


def test_contamination_report_matches_reference_sql(spark, sample_dir):
    expected = corpus.run_sql(
        "contamination_report", sample_dir, "documents", "benchmark"
    )
    assert any(expected["contaminated"].to_pylist())
    report = queries.contamination_report(spark, sample_dir).toArrow()
    assert_same_rows(report.select(expected.column_names), expected)
    for row in report.to_pylist():
        ranges = re.findall(r"(\d+)-(\d+)", row["hit_words"])
        assert sum(int(end) - int(start) for start, end in ranges) == row["n_hit"]


def test_scans_corpus_once_for_multiple_benchmark_blocks(spark, sample_dir, capsys):
    benchmark_df = make_benchmark_df(
        spark, [(i, corpus.generate_text(i, 20)) for i in range(8)]
    )
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    mark_contamination(docs_df, benchmark_df, block_bytes=400).explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(node) for node in ("FileScan", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]
