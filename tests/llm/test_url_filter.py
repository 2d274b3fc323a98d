"""Test URL rules against Python string matching and the n-gram model against Newton's method.

All URLs and labels are synthetic.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from curvewright.llm import rule_tables, url_filter
from curvewright.llm.url_filter import Rule, UrlModel, fit_url_model, classify_urls
from tests.llm import corpus
from tests.support import make_df

NEUTRAL_MODEL = UrlModel(np.zeros(8), 0.0)
SPAM_WORDS = "casino poker pills jackpot viagra warez".split()


def generate_labelled_urls(seed, count):
    """Generate (url, label) rows where every third URL has a spam word in its host or path."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        words = corpus.words(rng.getrandbits(32), 4)
        if i % 3 == 0:
            words[rng.randrange(4)] = rng.choice(SPAM_WORDS)
        rows.append(("https://{}-{}.test/{}/{}".format(*words), int(i % 3 == 0)))
    return rows


def make_training_df(spark, rows):
    return make_df(spark, "url string, label int", rows)


def make_urls_df(spark, *urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def make_rules_df(spark, rules):
    return make_df(
        spark, "verdict string, host string, path string", [tuple(r) for r in rules]
    )


def ngrams(url):
    fields = zip(("host", "path"), re.fullmatch("https://([^/]*)(.*)", url).groups())
    padded = {field: f"^{text.lower()}$" for field, text in fields}
    return {
        (field, text[start : start + size])
        for field, text in padded.items()
        for size in (3, 4, 5)
        for start in range(len(text) - size + 1)
    }


def test_extracts_host_and_path(spark):
    expected = {
        "HTTP://WWW.Éa.Test:80/A/b?c=/d#e": ("www.Éa.test:80", "/A/b"),
        "x://a.test?next=http://b.test/c": ("a.test", ""),
        "//a.test/go?to=y://b.test/c#d?e": ("b.test", "/c"),
        "file:///a\nb": ("", "/a\nb"),
        "a.test/b": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    results = url_filter.with_host_and_path(make_urls_df(spark, *expected)).collect()
    assert {row.url: (row.host, row.path) for row in results} == expected


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    rules = [
        Rule("block", "test", "/"),
        Rule("allow", "a.test", "/en/"),
        Rule("allow", "b.test", "/xy"),
        Rule("block", "c.b.test", "/"),
    ]
    expected = {
        "http://test/": ("test/", "block"),
        "http://M.A.test/en/1": ("a.test/en/", "allow"),
        "http://a.test/EN/1": ("test/", "block"),
        "http://aa.test/en/1": ("test/", "block"),
        "http://c.b.test/xy": ("c.b.test/", "block"),
        "http://a.test?/": (None, "allow"),
        "http://contest/": (None, "allow"),
    }
    results = classify_urls(
        make_urls_df(spark, *expected), NEUTRAL_MODEL, rules
    ).collect()
    assert {row.url: (row.rule, row.verdict) for row in results} == expected
    allowed_df = url_filter.filter_allowed_urls(
        make_urls_df(spark, *expected), NEUTRAL_MODEL, rules, threshold=0.4
    )
    assert allowed_df.collect() == [("http://M.A.test/en/1",)]
    with pytest.raises(ValueError, match="not deny"):
        classify_urls(make_urls_df(spark), NEUTRAL_MODEL, [Rule("deny", "test")])


@pytest.mark.parametrize("max_bytes", [0, rule_tables.MAX_BROADCAST_BYTES])
def test_rule_table_join_matches_linear_scan(spark, monkeypatch, capsys, max_bytes):
    monkeypatch.setattr(rule_tables, "MAX_BROADCAST_BYTES", max_bytes)
    rng = random.Random(3)

    def generate_host_and_path(min_labels):
        host = ".".join(rng.choices(["a", "B", "ab", ""], k=rng.randint(min_labels, 4)))
        return host, "/" + "".join(rng.choices("x/é\U0001f600", k=rng.randrange(4)))

    rules = [
        Rule(rng.choice(["allow", "block"]), *generate_host_and_path(2))
        for _ in range(300)
    ]
    rules += [Rule("block", "busy.test", f"/{n}") for n in range(0, 3000, 3)]
    url_parts = [generate_host_and_path(1) for _ in range(400)] + [
        ("m.busy.test", f"/{n}") for n in range(200)
    ]
    rules.sort(
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict == "allow",
            rule.host,
        )
    )
    expected = []
    for host, path in url_parts:
        host_rules = (
            rule
            for rule in rules
            if f".{host}".lower().endswith(f".{rule.host}".lower())
        )
        best_rule = next(
            (rule for rule in host_rules if path.startswith(rule.path)), None
        )
        outcome = (
            (best_rule.host + best_rule.path, best_rule.verdict)
            if best_rule
            else (None, "allow")
        )
        expected.append((f"http://{host}{path}", *outcome))

    classified_df = classify_urls(
        make_urls_df(spark, *(r[0] for r in expected)),
        NEUTRAL_MODEL,
        make_rules_df(spark, rules),
    )
    classified_df.explain()
    plan = capsys.readouterr().out
    assert ("BroadcastHashJoin" in plan) == bool(max_bytes) and "Python" not in plan
    assert sorted(classified_df.select("url", "rule", "verdict").collect()) == sorted(
        expected
    )
    assert 100 < sum(rule is None for _, rule, _ in expected) < 500


def test_handles_edge_case_rule_tables(spark):
    rules = [("block", "a.test", None)] * 2 + [("allow", "A.test", "")]
    rules += [(None, "b.test", "/"), ("block", None, "/")]
    rules_df = corpus.with_collision_columns(make_rules_df(spark, rules))
    allowed_urls = [None, "", "http://b.test/", "http://b.test/"]
    pages_df = make_urls_df(
        spark,
        *allowed_urls,
        "http://a.test",
        f"http://{'x.' * 50_000}a.test/{'y' * 50_000}",
    )
    pages_df = corpus.with_collision_columns(pages_df).withColumn("fitting", lit(7))
    allowed_rows = url_filter.filter_allowed_urls(
        pages_df, NEUTRAL_MODEL, rules_df
    ).collect()
    assert sorted((row.url for row in allowed_rows), key=repr) == sorted(
        allowed_urls, key=repr
    )

    unmatched_df = classify_urls(pages_df, NEUTRAL_MODEL, make_rules_df(spark, []))
    assert unmatched_df.columns == classify_urls(pages_df, NEUTRAL_MODEL).columns
    rows = unmatched_df.collect()
    assert [(row.rule, row.fitting) for row in rows] == [(None, 7)] * 6
    corpus.assert_collision_columns_preserved(rows)
    assert classify_urls(make_urls_df(spark), NEUTRAL_MODEL, rules_df).collect() == []
    with pytest.raises(ValueError, match="not deny"):
        classify_urls(
            pages_df,
            NEUTRAL_MODEL,
            make_rules_df(spark, [*rules, ("deny", "a.test", "")]),
        )


def test_scores_match_reference_logistic_regression(spark):
    rows = [*generate_labelled_urls(0, 45), ("https://\U0001f600é.test/ÜBER", 1)]
    num_buckets = 512
    ngrams_df = make_df(
        spark, "field string, ngram string", set().union(*(ngrams(u) for u, _ in rows))
    )
    hashed = ngrams_df.withColumn("hash", F.hash("field", "ngram")).collect()
    bucket_by_ngram = {
        (field, ngram): value % num_buckets for field, ngram, value in hashed
    }
    features = np.zeros((len(rows), num_buckets + 1))
    labels = np.array([label for _, label in rows])
    for feature_row, (url, _) in zip(features, rows):
        feature_row[
            [num_buckets, *(bucket_by_ngram[ngram] for ngram in ngrams(url))]
        ] = 1
    weights = np.zeros(num_buckets + 1)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features + np.eye(
            num_buckets + 1
        )
        weights -= np.linalg.solve(hessian, features.T @ (probs - labels) + weights)

    ignored_rows = [
        *[rows[0]] * 50,
        (None, 1),
        ("https://a.test/", None),
        ("https://b.test/", 2),
    ]
    model = fit_url_model(
        make_training_df(spark, rows + ignored_rows),
        buckets=num_buckets,
        tolerance=1e-9,
    )
    scores = {
        row.url: row.score
        for row in classify_urls(make_training_df(spark, rows), model).collect()
    }
    np.testing.assert_allclose([scores[url] for url, _ in rows], probs, atol=1e-3)


def test_accuracy_on_unseen_hosts(spark):
    model = fit_url_model(make_training_df(spark, generate_labelled_urls(1, 600)))
    predictions = classify_urls(
        make_training_df(spark, generate_labelled_urls(2, 600)).coalesce(1), model
    ).collect()
    assert (
        np.mean([(row.verdict == "block") == row.label for row in predictions]) >= 0.97
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_url = "https://a.test/" + "x" * 300_000
    training_rows = [
        ("https://a.test/casino", 1),
        ("https://a.test/x", 0),
        ("https://a.test/xxxxx", 0),
    ]
    model = fit_url_model(
        corpus.with_collision_columns(make_training_df(spark, training_rows))
    )
    pages_df = make_urls_df(
        spark, None, None, "", "no address", long_url, f"{long_url}/casino"
    )
    pages_df = corpus.with_collision_columns(pages_df).withColumn("host", lit(7))
    predictions = classify_urls(pages_df, model).collect()
    assert [row.score for row in predictions[:4]] == pytest.approx(
        [1 / (1 + np.exp(-model.bias))] * 4
    )
    assert (
        predictions[4].score < predictions[5].score and predictions[4].host == "a.test"
    )
    corpus.assert_collision_columns_preserved(predictions)
    allowed_df = url_filter.filter_allowed_urls(pages_df, model, threshold=1)
    assert (
        allowed_df.schema.names == pages_df.schema.names
        and allowed_df.collect() == pages_df.collect()
    )


def test_handles_empty_training_and_input_data(spark):
    model = fit_url_model(make_training_df(spark, []))
    assert classify_urls(make_urls_df(spark), model).collect() == []
    (row,) = classify_urls(make_urls_df(spark, "https://a.test/"), model).collect()
    assert (row.score, row.verdict) == (0.5, "allow")


def test_classification_uses_no_python_udfs_or_shuffle(spark, sample_dir, capsys):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    classify_urls(pages_df, NEUTRAL_MODEL, [Rule("block", "test")]).select(
        "page_id", "verdict"
    ).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<page_id:bigint,url:string>" in plan
    assert not re.search("Python|Arrow|Exchange", plan)
