"""Match URLs against a rule table, such as a blocklist with millions of entries.

Joining on host alone would pair every page of a large site with every rule for that site. Instead,
each URL is expanded into the few join keys that a matching rule could have: a host suffix, and the
path truncated to each prefix length found in that suffix's rules. The lookup is then an equi-join.

Only distinct URLs are matched, and only built-in functions are used. Each lookup table is measured
and broadcast if small; otherwise Spark splits the join's skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    explode,
    ifnull,
    least,
    left,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)

from curvewright.session import checkpoint

ALLOW, BLOCK = "allow", "block"

MAX_BROADCAST_BYTES = 32 << 20


def with_matching_rule(
    pages: DataFrame, rules: DataFrame, output_col: str
) -> DataFrame:
    """Match rows on ``host`` and ``path``, adding the rule's ``name`` and ``verdict`` as a struct.

    ``rules`` has ``verdict``, ``host`` and ``path``. The longest name takes precedence, and ties go
    to block rules. Rules without a verdict or host are ignored, rules without a path match every
    path, and duplicate rules count once. ``output_col`` is null if no rule matches.

    Raises:
        ValueError: If a verdict is neither ``allow`` nor ``block``.
    """
    unique_rules = checkpoint(_deduplicate_rules(rules))
    n_labels = size(split("suffix", r"\."))
    depth, invalid_verdict = unique_rules.agg(F.max(n_labels), F.min("unknown")).first()
    if invalid_verdict is not None:
        raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {invalid_verdict}.")

    prefix_lengths = checkpoint(
        unique_rules.select("suffix", length("prefix").alias("length")).distinct()
    )
    best_matches = (
        pages.select("host", "path")
        .distinct()
        .withColumn("suffix", explode(_host_suffixes(depth or 1)))
        .join(_broadcast_if_small(prefix_lengths), "suffix")
        .where(col("length") <= length("path"))
        .withColumn("prefix", left("path", "length"))
        .join(_broadcast_if_small(unique_rules), ["suffix", "prefix"])
        .groupBy("host", "path")
        .agg(F.min("rule").alias("rule"))
        .select(struct("host", "path", "rule.name", "rule.verdict").alias(output_col))
    )
    join_condition = [col(name) == col(output_col)[name] for name in ("host", "path")]
    joined = pages.join(
        _broadcast_if_small(checkpoint(best_matches)), join_condition, "left"
    )
    return joined.withColumn(output_col, col(output_col).dropFields("host", "path"))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Keep one ``rule`` per host ``suffix`` and path ``prefix``; higher precedence sorts first."""
    verdict = col("verdict")
    name = concat("host", "path")
    rule = struct(
        -length(name), verdict != BLOCK, "host", name.alias("name"), "verdict"
    )
    invalid_verdict = when(~verdict.isin(ALLOW, BLOCK), verdict)
    return (
        rules.select("verdict", "host", ifnull("path", lit("")).alias("path"))
        .dropna()
        .groupBy(lower("host").alias("suffix"), col("path").alias("prefix"))
        .agg(F.min(rule).alias("rule"), F.min(invalid_verdict).alias("unknown"))
    )


def _host_suffixes(depth: int) -> Column:
    """Return the suffixes of ``host`` with up to ``depth`` labels, the maximum in any rule."""
    counts = sequence(lit(1), least(size(split("host", r"\.")), lit(depth)))
    return transform(
        counts, lambda n: call_function("substring_index", "host", lit("."), -n)
    )


def _broadcast_if_small(checkpointed: DataFrame) -> DataFrame:
    """Choose the join hint by byte size rather than row count, since path length is unbounded."""
    n_bytes = (
        checkpointed.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return checkpointed.hint("broadcast" if n_bytes <= MAX_BROADCAST_BYTES else "merge")
