"""Test hyperdimensional language identification against a NumPy reference and held-out data."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from curvewright.llm import inputs, language, queries
from tests.llm import corpus
from tests.support import make_df

# Syllables for each synthetic language.
SYLLABLES = {
    "latin": corpus.SYLLABLES,
    "other latin": "ab ec id of ug ah ej ik ol um".split(),
    "cyrillic": "ба ве ги до жу за ки ло".split(),
}


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (corpus.generate_text(i, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(20)
    ]
    invalid_rows = [(None, "null text"), ("123", "no letters"), ("no label", None)]
    return make_df(spark, "text string, lang string", rows + invalid_rows)


@pytest.fixture(scope="module")
def model(examples):
    return language.fit_languages(examples)


def reference_profile(text, dimensions):
    letters = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    total = np.zeros(dimensions)
    for trigram, count in Counter(zip(letters, letters[1:], letters[2:])).items():
        packed = language.make_letter_vectors(
            np.array([*map(ord, trigram)]), dimensions
        )
        first, second, third = 1 - 2.0 * np.unpackbits(packed.view(np.uint8), axis=1)
        total += round(count**0.5) * np.roll(first, 128) * np.roll(second, 64) * third
    return total / np.linalg.norm(total)


def test_profiles_match_reference_implementation():
    texts = ["a", "Abc, abc!  ABC 12 cba", "漢字とかな", corpus.generate_text(1, 3000)]
    profiles = language.compute_profiles(pa.array([*texts, "12 ...", None]), 256, 3)
    np.testing.assert_allclose(
        profiles[:4], [reference_profile(text, 256) for text in texts], atol=1e-12
    )
    assert not profiles[4:].any()


def test_identifies_unseen_texts_even_after_long_numeric_prefix(spark, model):
    lang_by_text = {
        corpus.generate_text(99, 6, syllables).upper(): lang
        for lang, syllables in SYLLABLES.items()
    }
    lang_by_text[
        "1 " * 100_000 + corpus.generate_text(98, 20, SYLLABLES["cyrillic"])
    ] = "cyrillic"
    predictions = language.identify_language(
        corpus.make_documents_df(spark, lang_by_text), model
    ).collect()
    assert model.languages == sorted(SYLLABLES)
    assert {row.text: row.lang_pred for row in predictions} == lang_by_text


def test_model_is_independent_of_partitioning_and_row_order(examples, model):
    assert (
        language.fit_languages(examples.repartition(3)).prototypes == model.prototypes
    ).all()


def test_duplicate_texts_do_not_skew_prototypes(spark, examples):
    def fit_with_duplicates(count):
        duplicates_df = spark.range(count).select(lit("zzz zzz zzz"), lit("latin"))
        return language.fit_languages(examples.union(duplicates_df))

    model_with_duplicates = fit_with_duplicates(5000)
    assert (model_with_duplicates.prototypes == fit_with_duplicates(1).prototypes).all()
    clean_df = corpus.make_documents_df(spark, [corpus.generate_text(99, 30)])
    assert (
        language.keep_languages(clean_df, model_with_duplicates, ["latin"]).count() == 1
    )


def test_duplicates_and_nulls_do_not_change_prototypes_at_max_texts_limit(
    spark, examples
):
    duplicate_text = lit(corpus.generate_text(0, 80, SYLLABLES["cyrillic"]))
    text_col = when(col("id") % 3 == 0, duplicate_text).when(
        col("id") % 3 == 1, col("id").cast("string")
    )
    noise_df = spark.range(30_000).select(text_col, lit("cyrillic"))
    base_model, noisy_model = (
        language.fit_languages(df, max_texts=3)
        for df in (examples, examples.union(noise_df))
    )
    assert (
        noisy_model.languages == sorted(SYLLABLES)
        and (noisy_model.prototypes == base_model.prototypes).all()
    )
    hashed_rows = (
        examples.where("lang = 'cyrillic'").select(xxhash64("text"), "text").collect()
    )
    sampled_rows = sorted(hashed_rows, key=lambda row: row[0] % 2**64)[:3]
    total = sum(
        reference_profile(row.text, language.DIMENSIONS) for row in sampled_rows
    )
    np.testing.assert_allclose(
        base_model.prototypes[0], total / np.linalg.norm(total), atol=1e-6
    )
    with pytest.raises(ValueError, match="more than 2 values"):
        language.fit_languages(examples, max_languages=2)


def test_predictions_match_reference_implementation(spark, model):
    def compute_unit_centroid(texts):
        total = sum(reference_profile(text, language.DIMENSIONS) for text in texts)
        return total / np.linalg.norm(total)

    prototypes = {
        lang: compute_unit_centroid(
            corpus.generate_text(i, 80, syllables) for i in range(20)
        )
        for lang, syllables in SYLLABLES.items()
    }
    texts = [corpus.generate_text(i, 3, sum(SYLLABLES.values(), [])) for i in range(30)]
    for row in language.identify_language(
        corpus.make_documents_df(spark, texts), model
    ).collect():
        score, lang = max(
            (prototype @ compute_unit_centroid([row.text]), lang)
            for lang, prototype in prototypes.items()
        )
        assert (row.lang_pred, row.score) == (
            lang,
            pytest.approx(max(score, 0), abs=1e-6),
        )


def test_keep_languages_drops_unknown_scripts_and_unselected_languages(spark, model):
    texts = [
        corpus.generate_text(7, 30),
        corpus.generate_text(7, 30, SYLLABLES["cyrillic"]),
        "αβγ δεζ ηθι",
        "42",
        None,
    ]
    docs_df = corpus.make_documents_df(spark, texts)
    assert [
        row.doc_id for row in language.keep_languages(docs_df, model).collect()
    ] == [0, 1]
    assert language.keep_languages(docs_df, model, ["cyrillic"]).collect() == [
        (1, texts[1])
    ]


def test_handles_edge_case_rows_and_column_collisions(spark, model):
    docs_df = corpus.with_collision_columns(
        corpus.make_documents_df(spark, corpus.make_edge_case_rows())
    )
    predictions = language.identify_language(
        docs_df.withColumn("score", lit("x")), model
    ).collect()
    corpus.assert_collision_columns_preserved(predictions)
    assert [(row.lang_pred, row.score) for row in predictions[:5]] == [("und", 0)] * 5
    assert all(
        row.lang_pred in SYLLABLES and 0 <= row.score <= 1 for row in predictions[5:]
    )
    corpus.assert_collision_columns_preserved(
        language.keep_languages(docs_df, model).collect()
    )


def test_handles_ties_and_empty_inputs(spark, model):
    docs_df = corpus.make_documents_df(spark, ["same"])
    for rows, expected in (([("same", "b"), ("same", "a")], "a"), ([], "und")):
        fitted_model = language.fit_languages(
            make_df(spark, "text string, lang string", rows)
        )
        assert (
            language.identify_language(docs_df, fitted_model).first().lang_pred
            == expected
        )
    assert (
        language.identify_language(corpus.make_documents_df(spark, []), model).collect()
        == []
    )


def test_held_out_accuracy(spark, sample_dir):
    labels_df = inputs.read(spark, sample_dir, "documents").select("doc_id", "lang")
    predictions_df = queries.language_predictions(spark, sample_dir)
    held_out_df = predictions_df.where("held_out").join(labels_df, "doc_id")
    assert np.mean([row.lang == row.lang_pred for row in held_out_df.collect()]) >= 0.98
