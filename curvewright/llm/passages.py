"""Passage-level deduplication: remove passages that already occur in an earlier document.

A word is removed if it lies in a window of ``min_words`` words that also occurs in a document with
a smaller ``doc_id``.

1. Texts are split into content-defined chunks, which are deduplicated by digest. Duplicate chunks
   that are consecutive both here and in their source document form a run.
2. Chunk boundaries don't align with passage boundaries, and a passage's chunks may first occur in
   different documents. So a window that no run covers, but whose inner chunks are all shared, is
   looked up by its own digest. This makes the result exact at word level.
3. Each run is verified against the source bytes, so a digest collision never removes text.

The corpus is scanned three times: to chunk it, to select the candidate documents that may share a
window, and to pass through the unchanged ones. Only candidate texts are ever shuffled.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    inline,
    lag,
    length,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from curvewright.llm import frames
from curvewright.llm.chunk_runs import TRACES_SCHEMA, trace_repeats
from curvewright.llm.chunking import RADIUS, content_chunks
from curvewright.llm.groups import scratch_table, with_small_group_aggregates
from curvewright.session import prepare_lookup, broadcast_if_small, checkpoint

MIN_WORDS = 50

WORD = re.compile(rb"\S+")
SPANS_TYPE = "array<struct<start: int, end: int>>"


def cut_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Remove from ``text`` the passages of at least ``min_words`` seen under a smaller ``doc_id``.

    Passages must match byte for byte, and words are delimited by ASCII whitespace. Adds
    ``removed_spans``, the byte ranges [start, end) in the original text, and ``n_removed_words``.
    Every such passage is found; ``radius`` controls the chunk size and only affects performance.

    Null and empty texts are unchanged, as are rows with a null id. Duplicates within a document
    are kept, and rows that share an id are treated as one document.
    """
    key = frames.unique_column_name(docs, "repeater_id")
    hints = frames.unique_column_name(docs, "hints")
    same_id = col("doc_id") == col(key)
    with scratch_table(
        content_chunks(docs.dropna(subset="doc_id"), min_words, radius)
    ) as chunked:
        shared = checkpoint(_find_shared_chunks(chunked))
    candidate_ids = broadcast_if_small(shared.select(col("doc_id").alias(key)))
    candidates = checkpoint(docs.join(candidate_ids, same_id, "left_semi"))

    texts = candidates.select(col("doc_id").cast("bigint"), "text")
    trace = partial(trace_repeats, min_words, radius)
    with scratch_table(
        frames.map_slices(texts.join(shared, "doc_id"), trace, TRACES_SCHEMA)
    ) as traces:
        chunk_matches = traces.select("doc_id", inline("runs"))
        window_matches = _find_repeated_windows(
            traces.select("doc_id", inline("open_blocks"))
        )
        runs = checkpoint(_merge_into_runs(chunk_matches.unionByName(window_matches)))
    matched_ids = prepare_lookup(runs.select(col("doc_id").alias(key)).distinct())

    unchanged = docs.join(matched_ids, same_id, "left_anti").withColumns(
        {
            "removed_spans": array().cast(SPANS_TYPE),
            "n_removed_words": lit(0).cast("bigint"),
        }
    )
    # A document has fewer runs than words, so the collected list is bounded by its length.
    sources = (
        _with_source_excerpt(runs, texts)
        .groupBy(col("doc_id").alias(key))
        .agg(collect_list(struct("start", "excerpt")).alias(hints))
    )
    matched = candidates.join(matched_ids, same_id, "left_semi").join(
        sources, same_id, "left"
    )
    schema = f"text binary, removed_spans {SPANS_TYPE}, n_removed_words bigint"
    deduped = frames.with_batch_columns(
        matched, ["text", hints], partial(_cut_texts, min_words), schema
    )
    return unchanged.union(
        deduped.drop(key, hints).withColumn("text", col("text").cast("string"))
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Apply ``cut_repeated_passages`` and drop the documents that it leaves blank.

    Returns the columns of ``docs``. If present, ``n_chars`` is recomputed for modified texts.
    """
    packed = docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    deduped = cut_repeated_passages(packed, min_words)
    is_changed = col("n_removed_words") > 0
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_changed, length("text")).otherwise(
            columns["n_chars"]
        )
    retained = deduped.where(~is_changed | col("text").rlike(r"\S"))
    return retained.select(*(column.alias(name) for name, column in columns.items()))


def _find_shared_chunks(chunked: DataFrame) -> DataFrame:
    """Return each candidate document's shared ``chunks``, with their first occurrences."""
    zipped = posexplode(arrays_zip("digests", "places", "followers")).alias(
        "number", "chunk"
    )
    chunks = chunked.select("doc_id", zipped).select("doc_id", "number", "chunk.*")
    aggregates = {
        "source_id": F.min("doc_id"),
        "last_id": F.max("doc_id"),
        "place": min_by("places", "doc_id"),
    }
    is_shared = col("source_id") < col("last_id")
    shared = with_small_group_aggregates(
        chunks, ["digests"], "doc_id", aggregates, is_shared
    )
    entry = struct(
        "number", "followers", col("digests").alias("digest"), "source_id", "place"
    )
    bare_window_docs = chunked.where("has_bare_window").select(
        "doc_id", "has_bare_window"
    )

    def starts_shared_window(chunk: Column, index: Column) -> Column:
        last_chunk = get("chunks", index + chunk.followers)
        # A gap makes the chunk number larger. It can only be smaller when rows share an id.
        return (chunk.followers >= 0) & (
            last_chunk.number <= chunk.number + chunk.followers
        )

    return (
        shared.select("doc_id", entry.alias("entry"))
        .unionByName(bare_window_docs, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("entry")).alias("chunks"),
            bool_or("has_bare_window").alias("has_bare_window"),
        )
        .where(
            col("has_bare_window")
            | (size(F.filter("chunks", starts_shared_window)) > 0)
        )
        .drop("has_bare_window")
    )


def _find_repeated_windows(blocks: DataFrame) -> DataFrame:
    """Return each block's first and last duplicate windows, which overlap and cover the rest."""

    def explode_windows(df: DataFrame) -> DataFrame:
        zipped = inline(arrays_zip("starts", "ends", "digests")).alias(
            "start", "end", "digest"
        )
        return df.select("doc_id", "block", "anchor", zipped)

    source_aggs = {
        "source_id": F.min("doc_id"),
        "source_start": min_by("start", "doc_id"),
    }
    aggregates = source_aggs | {"last_id": F.max("doc_id")}
    is_shared = col("source_id") < col("last_id")
    span = struct(
        "start", "end", "source_id", expr("source_start - start").alias("shift")
    )
    return (
        with_small_group_aggregates(
            blocks,
            ["anchor", "digest"],
            "doc_id",
            aggregates,
            is_shared,
            explode_windows,
        )
        .where(col("source_id") < col("doc_id"))
        .groupBy("doc_id", "block")
        .agg(array_distinct(array(F.min(span), F.max(span))).alias("outermost"))
        .select("doc_id", inline("outermost"))
    )


def _merge_into_runs(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent [start, end) ranges with equal ``source_id`` and ``shift``."""
    group_keys = ["doc_id", "source_id", "shift"]
    window_spec = Window.partitionBy(*group_keys).orderBy("start", "end")
    is_new_run = col("start") > lag("end").over(window_spec)
    numbered = matches.withColumn("run", count_if(is_new_run).over(window_spec))
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return numbered.groupBy(*group_keys, "run").agg(*bounds).drop("run")


def _with_source_excerpt(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``excerpt``: a run's source bytes, plus one on each side to detect word boundaries.

    Each excerpt is extracted once, however many documents repeat it, and attached by a salted join.
    """
    range_cols = {
        "offset": col("start") + col("shift"),
        "length": col("end") - col("start") + 2,
    }
    salted = frames.with_salt(runs.withColumns(range_cols), "doc_id")
    join_keys = ["source_id", "offset", "length"]
    ranges = prepare_lookup(
        salted.groupBy(*join_keys).agg(frames.collect_salts(salted))
    )
    padded = frames.to_utf8_bytes(concat(lit(" "), "text", lit(" ")))
    texts = docs.select(col("doc_id").alias("source_id"), padded.alias("bytes"))
    excerpt = col("bytes").substr(col("offset") + 1, col("length")).alias("excerpt")
    excerpts = (
        texts.join(ranges, "source_id").select(*join_keys, "salts", excerpt).distinct()
    )
    return salted.join(frames.explode_salts(excerpts), [*join_keys, "salt"])


def _cut_texts(min_words: int, texts: pa.Array, hints: pa.Array) -> dict:
    result = {"text": [], "removed_spans": [], "n_removed_words": []}
    for text, runs in zip(texts.cast(pa.large_binary()).to_pylist(), hints.to_pylist()):
        padded = b" %b " % (text or b"")
        passages = (
            span for run in runs or () for span in _matching_word_ranges(padded, **run)
        )
        if min_words == 1:
            # Single-word windows do not overlap, so the whitespace between them is preserved.
            passages = (
                word.span() for span in passages for word in WORD.finditer(text, *span)
            )
        spans = _merge_spans(
            span for span in passages if _words(text, *span) >= min_words
        )
        offsets = [0, *(offset for span in spans for offset in span), None]
        retained = (text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
        result["text"].append(text and b"".join(retained))
        result["removed_spans"].append(
            [{"start": start, "end": end} for start, end in spans]
        )
        result["n_removed_words"].append(sum(_words(text, *span) for span in spans))
    return result


def _words(text: bytes, start: int, end: int) -> int:
    return len(text[start:end].split())


def _matching_word_ranges(
    padded: bytes, start: int, excerpt: bytes
) -> Iterator[tuple[int, int]]:
    """Yield the word-aligned byte ranges in which a run matches its source ``excerpt``.

    ``padded`` is the text with a space on each side. The whole run matches, unless there was a
    digest collision or part of the run comes from another row with the same id.
    """
    candidate = padded[start : start + len(excerpt)]
    mismatches = (
        np.frombuffer(candidate, np.uint8)
        != np.frombuffer(excerpt, np.uint8)[: len(candidate)]
    )
    for left, right in pairwise(
        [0, *np.flatnonzero(mismatches).tolist(), len(candidate) - 1]
    ):
        offset = start + left
        passage = candidate[left + 1 : right]
        if _splits_word(candidate, left + 1) or _splits_word(excerpt, left + 1):
            partial_word = b"".join(passage.split(maxsplit=1)[:1])
            offset = offset + len(partial_word)
            passage = passage[len(partial_word) :]
        if _splits_word(candidate, right) or _splits_word(excerpt, right):
            passage = passage.removesuffix(b"".join(passage.rsplit(maxsplit=1)[-1:]))
        if passage.strip():
            offset += len(passage) - len(passage.lstrip())
            yield offset, offset + len(passage.strip())


def _splits_word(text: bytes, position: int) -> bool:
    return position > 0 and len(text[position - 1 : position + 1].strip()) == 2


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
