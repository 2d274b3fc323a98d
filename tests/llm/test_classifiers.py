"""Test the quality and toxicity classifiers. All texts and "insults" here are synthetic."""

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit, xxhash64

from curvewright.llm import quality, queries, toxicity, training
from curvewright.sources.tables import table_path
from tests.llm import corpus
from tests.support import make_df

INSULTS = ["snorkwit", "snorkface", "grumblewort"]

MODELS = {
    "quality": (quality.fit_quality, quality.score_quality),
    "toxic": (toxicity.fit_toxicity, toxicity.score_toxicity),
}


def make_training_df(spark, rows):
    return make_df(spark, "text string, label int", rows)


def generate_sentences(seed, count):
    return [
        corpus.generate_text(seed * 10_000 + i, 8).capitalize() + "."
        for i in range(count)
    ]


def generate_repetitive_text(seed):
    return " ".join(word for word in corpus.words(seed, 6) for _ in range(10))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng, rows = random.Random(0), []
    for seed in range(200):
        sentences = generate_sentences(seed, rng.randint(1, 30))
        if seed % 5 == 0:
            sentences[rng.randrange(len(sentences))] = (
                f"{corpus.generate_text(seed, 4)} {rng.choice(INSULTS)}!"
            )
        rows.append((" ".join(sentences), int(seed % 5 == 0)))
    return toxicity.fit_toxicity(make_training_df(spark, rows))


def test_class_counts_cover_every_labelled_row(spark):
    rows = [(corpus.generate_text(i % 40, 30), i % 3) for i in range(120)] + [
        (None, 1),
        ("x", None),
    ]
    labelled_df = training.prepare_labelled_texts(
        make_training_df(spark, rows).repartition(7)
    )
    feature_counts, doc_counts = training.count_features_by_class(
        labelled_df, quality.indicators, 1 << quality.FEATURE_BITS
    )
    assert doc_counts.tolist() == [40, 41]
    for label in (0, 1):
        _, features = quality.indicators(
            pa.array([text for text, row_label in rows if row_label == label])
        )
        assert (
            feature_counts[label]
            == np.bincount(features, minlength=feature_counts.shape[1])
        ).all()


def test_bounded_sample_respects_limits_regardless_of_duplicates_and_partitioning(
    spark,
):
    rows = [(f"{i:010d}", i % 2) for i in range(100)]

    def collect_sample_hashes(df, *limits):
        sample_df = training.bounded_sample(
            training.prepare_labelled_texts(df), length("text"), *limits
        )
        return training.collect(sample_df)["draw"].to_pylist()

    baseline = collect_sample_hashes(make_training_df(spark, rows), 20, 10**6)
    assert len(baseline) == 20
    assert (
        collect_sample_hashes(make_training_df(spark, rows * 5).repartition(3), 20, 75)
        == baseline[:7]
    )


def test_log_count_ratios_match_class_sign_and_are_zero_for_unseen_features():
    ratios = quality.log_count_ratios(np.array([[9, 0, 0], [10, 89, 0]]), smoothing=1)
    assert ratios[0] < 0 < ratios[1] and ratios[2] == 0


def test_coordinate_descent_minimises_hinge_loss(monkeypatch):
    monkeypatch.setattr(quality, "TOLERANCE", 1e-7)
    monkeypatch.setattr(quality, "MAX_EPOCHS", 5000)
    rng = np.random.default_rng(0)
    has_feature = rng.random((40, 8)) < 0.6
    ratios = rng.normal(size=8)
    signs = rng.choice([-1, 1], 40)
    design_matrix = (
        has_feature
        * ratios
        / np.linalg.norm(has_feature * ratios, axis=1, keepdims=True)
    )

    def objective(params):
        margins = signs * (design_matrix @ params[:-1] + params[-1])
        return params @ params / 2 + 2 * np.maximum(1 - margins, 0).sum()

    optimum = np.append(
        *quality.dual_coordinate_descent(
            [*map(np.flatnonzero, has_feature)], ratios, signs, 2
        )
    )
    assert all(
        objective(optimum) <= objective(optimum + step)
        for step in rng.normal(0, 0.01, (500, 9))
    )


def test_quality_model_generalises_to_unseen_words(spark):
    rows = [
        (
            (generate_repetitive_text(i), 0)
            if i % 4 == 0
            else (corpus.generate_text(i, 60), 1)
        )
        for i in range(200)
    ]
    model = quality.fit_quality(make_training_df(spark, rows))
    unseen_texts = [
        corpus.generate_text(1, 60, list("klmnopq")),
        " ".join(["zzz"] * 20 + ["yyy"] * 20),
    ]
    good, bad = quality.score_quality(
        corpus.make_documents_df(spark, unseen_texts), model
    ).collect()
    assert good.score > 0.7 and bad.score < 0.3


def test_candidate_selection_excludes_frequent_but_weakly_associated_terms():
    counts = np.array([[4_500_000, 900, 0], [600_000, 900, 1]])
    assert list(
        toxicity.select_candidate_buckets(counts, np.array([9, 1]) * 10**6)
    ) == [False, True, False]


def test_learns_rare_toxic_term_among_many_more_frequent_terms(spark):
    frequent_texts = [
        " ".join(f"{i}snork" for i in range(k, 9000, 30)) for k in range(30)
    ]
    rows = [
        (f"{text}. {corpus.generate_text(i, 8)}", 1)
        for text in frequent_texts
        for i in range(12)
    ]
    rows += [(f"Grumblewort! {corpus.generate_text(i, 8)}", 1) for i in range(8)]
    rows += [
        (f"{corpus.generate_text(i % 12, 8)}. {corpus.generate_text(i, 8)}", 0)
        for i in range(1000)
    ]
    model = toxicity.fit_toxicity(make_training_df(spark, rows))
    docs_df = corpus.make_documents_df(
        spark, ["Grumblewort!", corpus.generate_text(1, 8)]
    )
    toxic, clean = sorted(toxicity.score_toxicity(docs_df, model).collect())
    assert toxic.score > 0.7 and clean.score < 0.1


def test_noisy_or_gradient_matches_finite_differences():
    bags = toxicity.SentenceBags(
        *map(np.array, ([1, 0, 1], [0, 0, 1], [0, 0, 1, 2], [0, 1, 1, 1]))
    )
    params = np.array([1.5, 0.5, -2.0])

    def loss(x):
        return toxicity.noisy_or_loss(bags, x[:-1], x[-1])

    numerical_grad = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(3)
    ]
    np.testing.assert_allclose(loss(params)[1], numerical_grad, rtol=1e-6)


def test_dropout_learns_term_that_always_cooccurs_with_more_frequent_term():
    # All 40 toxic bags have term 0 in a sentence, and ten of them have term 1 in another.
    bag_ids = np.append(np.arange(40), np.arange(10))
    terms = np.repeat([0, 1], [40, 10])
    bags = toxicity.SentenceBags(np.repeat([1, 0], 40), bag_ids, np.arange(50), terms)

    def fit_and_score_sentences(**options):
        weights, bias = toxicity.maximise_likelihood(bags, 2, penalty=0.05, **options)
        return training.sigmoid(weights + bias)

    assert fit_and_score_sentences(dropout=0)[1] < 0.01
    assert fit_and_score_sentences().min() > 0.7


def test_locates_single_toxic_sentence_in_long_clean_text(spark, toxicity_model):
    clean_text = " ".join(generate_sentences(777, 2000))
    toxic_sentence = "Café GRUMBLEWORT, truly?"
    texts = [clean_text, f"{clean_text}\n{toxic_sentence} {clean_text[:99]}"]
    clean, toxic = toxicity.score_toxicity(
        corpus.make_documents_df(spark, texts), toxicity_model
    ).collect()
    assert clean.score < 0.3 and clean.offending == []
    (span,) = toxic.offending
    assert (
        span.text
        == toxic_sentence
        == texts[1].encode()[span.start : span.end].decode().strip()
    )
    assert toxic.score > span.score > 0.7


def test_text_length_does_not_inflate_toxicity_score(spark, toxicity_model):
    clean_text = "Thank you. " * 100_000 + " ".join(generate_sentences(1, 500)) * 20
    docs_df = corpus.make_documents_df(
        spark, ["Thank you.", clean_text, f"{clean_text} A snorkwit! {clean_text}"]
    )
    short, long, toxic = (
        toxicity.score_toxicity(docs_df, toxicity_model).drop("text").collect()
    )
    assert long.score == short.score < 0.03
    assert toxic.score > 0.7 and [span.text for span in toxic.offending] == [
        "A snorkwit!"
    ]


def test_document_score_is_leaky_noisy_or_of_sentence_scores(spark, toxicity_model):
    docs_df = corpus.make_documents_df(
        spark, ["Snorkel here. Fine day!\nA snorkwit... ", "", None]
    )
    row, *blank_rows = toxicity.score_toxicity(
        docs_df, toxicity_model, min_sentence_score=0
    ).collect()
    p_no_leak = math.exp(-toxicity.LEAK)
    assert len(row.offending) == 3
    assert row.score == pytest.approx(
        1 - p_no_leak * np.prod([1 - s.score for s in row.offending])
    )
    assert [blank_row.score for blank_row in blank_rows] == pytest.approx(
        [1 - p_no_leak] * 2
    )


def test_toxicity_scores_match_reference_implementation(spark, toxicity_model):
    weights = dict(
        zip(toxicity_model.terms.view(np.uint64).tolist(), toxicity_model.weights)
    )

    def compute_hazard(sentence):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", sentence.lower())
        stems = [
            word[:size] for word in words for size in range(4, min(len(word), 7) + 1)
        ]
        terms = {
            corpus.splitmix64(int.from_bytes(stem.rjust(8, b"\0"), "little"))
            for stem in stems
        }
        weight = sum(
            weights.get(term, 0) for term in terms | set(map(corpus.hashed, words))
        )
        hazard = math.log1p(math.exp(toxicity_model.bias + weight))
        return hazard if hazard >= 0.02 else 0

    rng = random.Random(0)
    fragments = [*INSULTS, "Snorkel", "GRUMBLE", "été", *" \n.!,  "]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(100)]
    for row in toxicity.score_toxicity(
        corpus.make_documents_df(spark, texts), toxicity_model
    ).collect():
        total_hazard = sum(
            map(compute_hazard, re.split(rb"\n|(?<=[.!?])\s", row.text.encode()))
        )
        assert row.score == pytest.approx(1 - math.exp(-0.02 - total_hazard))


def plain_indicators(text):
    def get_char_class(byte):
        normalised = re.sub(rb"[a-z\x80-\xff]", b"a", bytes([byte]))
        return re.sub(rb"[A-Z]", b"A", re.sub(rb"[0-9]", b"0", normalised))[0]

    words, features = text.encode().split(), set()
    shapes = [
        corpus.splitmix64(
            get_char_class(word[0]) << 9
            | get_char_class(word[-1]) << 1
            | (word == prev_word)
        )
        for prev_word, word in zip([None, *words], words)
    ]
    for tokens, ngram_sizes in (
        ([*map(corpus.hashed, words)], (1, 2)),
        (shapes, (1, 2, 3, 4)),
    ):
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                ngram_hash = 0
                for token in tokens[start : start + size]:
                    ngram_hash = corpus.splitmix64(ngram_hash + token)
                features.add(ngram_hash >> 64 - quality.FEATURE_BITS)
    return features


def test_quality_scores_match_dense_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(quality, "TOLERANCE", 1e-7)
    monkeypatch.setattr(quality, "MAX_EPOCHS", 5000)
    texts = [
        generate_repetitive_text(i) if i % 3 else f"{corpus.generate_text(i, 30)} É 42!"
        for i in range(60)
    ]
    # Flip the first six labels so that the SVM's box constraint (the cost C) becomes active.
    training_df = make_training_df(
        spark, [(text, int(i % 3 == 0) ^ (i < 6)) for i, text in enumerate(texts)]
    )
    texts, labels, hashes = zip(
        *training_df.withColumn("draw", xxhash64("text")).collect()
    )
    feature_sets, labels, is_held_out = (
        [*map(plain_indicators, texts)],
        np.array(labels),
        np.array(hashes) % 5 == 0,
    )
    has_feature = np.array(
        [
            np.isin(sorted(set().union(*feature_sets)), list(features))
            for features in feature_sets
        ]
    )

    counts = np.array(
        [has_feature[~is_held_out & (labels == label)].sum(axis=0) for label in (0, 1)]
    )
    totals = counts.sum(axis=1, keepdims=True) + 1
    negative_freqs, positive_freqs = counts / totals + 2 / totals.sum()
    scaled = has_feature * np.log(positive_freqs / negative_freqs)
    design_matrix = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1)[:, None], np.ones(60)]
    )
    signed = (design_matrix * (2 * labels - 1)[:, None])[~is_held_out]
    duals = np.zeros(sum(~is_held_out))
    gram = signed @ signed.T
    for _ in range(50_000):
        duals = np.clip(duals + (1 - gram @ duals) / 100, 0, 1)
    margins = np.column_stack([design_matrix @ (duals @ signed), np.ones(60)])
    platt_params = np.array([4.0, 0])
    for _ in range(2000):
        scores = 1 / (1 + np.exp(-margins @ platt_params))
        platt_params -= (
            margins[is_held_out].T @ (scores - labels)[is_held_out]
            + platt_params
            - [4, 0]
        ) / 20

    actual = quality.score_quality(
        training_df, quality.fit_quality(training_df)
    ).collect()
    np.testing.assert_allclose([row.score for row in actual], scores, atol=1e-4)


@pytest.mark.parametrize("name", MODELS)
@pytest.mark.parametrize("labels", [[], [1], [0, 1, None, 7]])
def test_handles_edge_case_rows_column_collisions_and_degenerate_training_sets(
    spark, name, labels
):
    fit, score = MODELS[name]
    rows = [
        (text, label) for _, text in corpus.make_edge_case_rows() for label in labels
    ]
    model = fit(corpus.with_collision_columns(make_training_df(spark, rows)))
    docs_df = corpus.with_collision_columns(
        corpus.make_documents_df(spark, corpus.make_edge_case_rows())
    )
    scored = score(docs_df.withColumn("score", lit("x")), model).collect()
    corpus.assert_collision_columns_preserved(scored)
    assert len(scored) == len(corpus.make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert scored[0].score == scored[1].score and scored[6].score == scored[7].score
    assert score(corpus.make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "job, name, folds, held_out, accuracy",
    [
        (queries.quality_scores, "quality", 5, 0, 0.98),
        (queries.toxicity_scores, "toxic", 3, 1, 0.94),
    ],
)
def test_held_out_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path, job, name, folds, held_out, accuracy
):
    labels = corpus.table(sample_dir, "labels").to_pandas().set_index("doc_id")
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % folds == held_out for doc_id in labels.index
    ]
    scored = job(spark, sample_dir).toPandas().set_index("doc_id").loc[labels.index]
    assert list(scored["held_out"]) == is_held_out
    assert (scored["predicted"] == labels[name])[is_held_out].mean() >= accuracy

    labels.loc[is_held_out, name] ^= 1
    labels.reset_index().to_parquet(table_path(str(tmp_path), "labels"))
    pq.write_table(
        corpus.table(sample_dir, "documents"), table_path(str(tmp_path), "documents")
    )
    rescored = (
        job(spark, str(tmp_path)).toPandas().set_index("doc_id").loc[labels.index]
    )
    assert list(rescored["score"]) == list(scored["score"])
