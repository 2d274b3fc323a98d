"""Allow or block pages by their URL alone, before any of their text is read.

Hand-written rules take precedence when they match. All other URLs are classified by a logistic
regression on hashed character n-grams of the host and path (Baykan et al., 2009), so a few labelled
URLs generalise to hosts that are not on any list yet.

All row-level logic uses built-in Spark functions. With a short rule list, classification is a
single projection with no shuffle, so host skew adds no cost. Large rule sets are passed as a
DataFrame and joined. During training, Spark aggregates the loss and gradient over all labelled
rows, and the driver collects only one row per hash bucket.
"""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    explode,
    greatest,
    ifnull,
    isnotnull,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from curvewright.llm import frames
from curvewright.llm.quasi_newton import minimise
from curvewright.llm.rule_tables import ALLOW, BLOCK, with_matching_rule
from curvewright.session import checkpoint

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

NGRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 16


class Rule(NamedTuple):
    """A ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


# A small in-memory rule list, or a DataFrame of any size with the Rule fields as columns.
Rules = Iterable[Rule] | DataFrame


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression ``weights`` per hash bucket and ``bias``. Positive logits favour blocking."""

    weights: np.ndarray
    bias: float
    ngram_sizes: Sequence[int] = NGRAM_SIZES


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``, parsed from after the first ``://`` in ``url``.

    The host ends at ``/``, ``?`` or ``#``, so it includes any port. The path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``.
    """
    url = ifnull("url", lit(""))
    host, path = (regexp_extract(url, HOST_AND_PATH, group) for group in (1, 2))
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": lowercase_host, "path": path})


def ngram_buckets(sizes: Sequence[int], buckets: int) -> Column:
    """Return the distinct hash buckets of the ``host`` and ``path`` n-grams, hashed per field.

    Each field is wrapped in boundary markers so that n-grams can capture prefixes and suffixes.
    """

    def hash_field_ngrams(field: str, size: int) -> Column:
        padded = concat(lit("^"), lower(field), lit("$"))
        # A look-ahead yields overlapping n-grams in one pass; substring would rescan for each.
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))."), 1)
        return transform(ngrams, lambda ngram: pmod(F.hash(lit(field), ngram), buckets))

    bucket_arrays = (
        hash_field_ngrams(field, size) for field in ("host", "path") for size in sizes
    )
    return array_distinct(concat(*bucket_arrays))


def fit_url_model(
    examples: DataFrame,
    penalty: float = 1.0,
    ngram_sizes: Sequence[int] = NGRAM_SIZES,
    buckets: int = BUCKETS,
    max_steps: int = 100,
    tolerance: float = 1e-3,
) -> UrlModel:
    """Fit a model on ``url`` and ``label`` (1 = block, 0 = allow), ignoring other labels and nulls.

    Rows are deduplicated on host, path and label so that duplicates cannot dominate. ``penalty`` is
    the L2 regularisation strength for the weights and bias. Training stops when a step's relative
    improvement falls below ``tolerance``. With no examples, every URL scores 0.5.
    """
    label = col("label").try_cast("double")
    labelled_df = with_host_and_path(
        examples.where(isnotnull("url") & label.isin(0, 1))
    )
    deduped_df = labelled_df.select("host", "path", label.alias("label")).distinct()
    # Model the bias as the weight of an extra bucket present in every URL.
    features = array_append(ngram_buckets(ngram_sizes, buckets), buckets)
    train_df = checkpoint(deduped_df.select("label", features.alias("features")))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = _log_loss(train_df, weights)
        return loss + penalty * (weights @ weights) / 2, gradient + penalty * weights

    coefficients = minimise(objective, np.zeros(buckets + 1), max_steps, tolerance)
    return UrlModel(coefficients[:-1], float(coefficients[-1]), tuple(ngram_sizes))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Rules = (), threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the model's ``score`` and the ``verdict``.

    A rule's name is its host followed by its path. The longest match wins, and block rules win
    ties. If no rule matches, a URL is blocked when its score exceeds ``threshold``. URLs are never
    truncated; one that is null or has no ``://`` is scored on the bias alone.
    """
    parsed_df = with_host_and_path(pages)
    rule_col = frames.unique_column_name(pages, "fitting")
    if isinstance(rules, DataFrame):
        parsed_df = with_matching_rule(parsed_df, rules, rule_col)
        rule = col(rule_col)
    else:
        rule = _first_matching_rule(rules)
    score = col("score")
    buckets = ngram_buckets(model.ngram_sizes, len(model.weights))
    model_verdict = when(score > threshold, BLOCK).otherwise(ALLOW)
    return (
        _with_weight_sum(parsed_df, "score", buckets, model.weights)
        .withColumns({"rule": rule["name"], "score": _sigmoid(model.bias + score)})
        .withColumn("verdict", coalesce(rule["verdict"], model_verdict))
        .drop(rule_col)
    )


def filter_allowed_urls(
    pages: DataFrame, model: UrlModel, rules: Rules = (), threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, with their original columns unchanged."""
    row_col = frames.unique_column_name(pages, "row")
    classified_df = classify_urls(
        pages.select(struct("*").alias(row_col), "url"), model, rules, threshold
    )
    return classified_df.where(col("verdict") == ALLOW).select(f"{row_col}.*")


def _first_matching_rule(rules: Iterable[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the highest-precedence matching rule, or null."""
    cases = []
    for verdict, host, path in sorted(rules, key=_precedence):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {verdict}.")
        host_matches = concat(lit("."), "host").endswith(f".{host.lower()}")
        rule_struct = struct(
            lit(host + path).alias("name"), lit(verdict).alias("verdict")
        )
        cases.append(when(host_matches & col("path").startswith(path), rule_struct))
    return coalesce(*cases, lit(None).cast("struct<name string, verdict string>"))


def _precedence(rule: Rule) -> tuple:
    return -len(rule.host + rule.path), rule.verdict != BLOCK, rule


def _log_loss(examples: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Compute the negative log-likelihood and its gradient in a single aggregation by bucket."""
    margin, label = col("margin"), col("label")
    loss = greatest(margin, lit(0)) + log1p(exp(-F.abs(margin))) - label * margin
    bucket_sums_df = (
        _with_weight_sum(examples, "margin", col("features"), weights)
        .withColumns({"residual": _sigmoid(margin) - label, "loss": loss})
        .select(explode("features").alias("bucket"), "residual", "loss")
        .groupBy("bucket")
        .agg(F.sum("residual"), F.sum("loss"))
    )
    gradient, losses = np.zeros((2, len(weights)))
    for bucket, residual_sum, loss_sum in bucket_sums_df.collect():
        gradient[bucket], losses[bucket] = residual_sum, loss_sum
    return losses[-1], gradient


def _with_weight_sum(
    df: DataFrame, output_col: str, buckets: Column, weights: np.ndarray
) -> DataFrame:
    """Add ``output_col``, the sum of each row's bucket weights.

    The weights are passed as a scalar subquery because a literal would bloat every logged plan.
    """
    weights_csv = ",".join(
        repr(weight) if weight else "0" for weight in weights.tolist()
    )
    weights_df = df.sparkSession.sql(
        "VALUES (split(:text, ',')::array<double>)", {"text": weights_csv}
    )
    total = aggregate(
        buckets, lit(0.0), lambda acc, bucket: acc + col(output_col)[bucket]
    )
    return df.withColumn(output_col, weights_df.scalar()).withColumn(output_col, total)


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))
