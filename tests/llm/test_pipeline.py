"""Test the five-stage corpus pipeline on synthetic documents."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from curvewright.llm import inputs
from curvewright.sources.tables import table_path
from tests.llm import corpus
from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = corpus.generate_text(100, 12)


def to_document_rows(rows):
    return [(doc_id, text, "xx", None, len(text or "")) for doc_id, text in rows]


def write_data_dir(data_dir, rows):
    tables = {
        "documents": (DOCUMENTS_SCHEMA, to_document_rows(rows)),
        "benchmark": ("item_id long, text string", [(0, BENCHMARK_ITEM)]),
    }
    for name, schema_and_rows in tables.items():
        pq.write_table(
            make_arrow_table(*schema_and_rows), table_path(str(data_dir), name)
        )
    return str(data_dir)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_edge_case_rows_and_column_collisions(spark, tmp_path, name, stage):
    rows = corpus.make_edge_case_rows()
    docs_df = corpus.with_collision_columns(
        make_df(spark, DOCUMENTS_SCHEMA, to_document_rows(rows))
    )
    result_df = stage(spark, docs_df, write_data_dir(tmp_path, []))
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    results = result_df.collect()
    corpus.assert_collision_columns_preserved(results)
    expected_dropped = {"language_id": rows[:5], "minhash_near_dedup": [rows[6]]}.get(
        name, []
    )
    assert corpus.to_multiset(results, "doc_id", "text") == Counter(rows) - Counter(
        expected_dropped
    )


def test_rerun_resumes_after_last_completed_stage_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    def passthrough(spark, docs_df, data_dir):
        calls.append("first")
        return docs_df

    def fail_once(spark, docs_df, data_dir):
        calls.append("second")
        return docs_df.where(
            f"if({len(calls)} = 2, raise_error('made-up failure'), true)"
        )

    def run_pipeline(data_dir):
        return [
            row.text
            for row in corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()
        ]

    calls = []
    data_dir = write_data_dir(tmp_path, [(0, "old")])
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", passthrough), ("second", fail_once)]
    )
    with pytest.raises(Exception, match="made-up failure"):
        run_pipeline(data_dir)
    assert run_pipeline(data_dir) == run_pipeline(data_dir) == ["old"] and calls == [
        "first",
        "second",
        "second",
    ]
    assert run_pipeline(write_data_dir(tmp_path, [(0, "newer")])) == ["newer"]


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs_df = make_df(
        spark, "text string, lang string", [("word", None), ("42", None), (None, None)]
    )
    assert corpus_pipeline.keep_known_languages(spark, docs_df, "unused").collect() == [
        ("word", None)
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [])).collect() == []
