"""Detect benchmark text in a training corpus with suffix arrays, and remove contaminated documents.

Each corpus partition is split into shards of whole documents, without a shuffle. Each shard gets a
word-level suffix array, in which every suffix of every benchmark item is binary-searched. The
benchmark is broadcast to executor disks in bounded-size blocks, and a task loads one at a time.
The corpus is therefore read once and each array is built once, regardless of benchmark size.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
They are compared exactly, not by hash. A null text has no words, and an item without words matches
nothing.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from curvewright.llm import arrays, frames
from curvewright.llm.suffix_array import Matches, SuffixArray
from curvewright.llm.texts import ALPHANUMERIC, Texts

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate ``docs`` (doc_id, text) with their overlap with ``benchmark`` (item_id, text).

    An item's windows are its n-grams of ``window`` words; a shorter item is one window. Adds:

    - ``n_words``, and ``n_hit``, the number of words covered by any matching window;
    - ``hit_spans``: the matched words as sorted [start, end) ranges of word indices;
    - ``item_ids``: the distinct ids of items with a matching window, as sorted strings. An item
      with a null id still matches, but is not listed;
    - ``longest_match``: the word count of the longest exact match that contains a window, or 0;
    - ``contaminated``: whether any word matched. False for null and empty texts.
    """
    schema = (
        "n_words bigint, hit_spans array<struct<start: bigint, end: bigint>>, "
        "item_ids array<string>, longest_match bigint"
    )
    find_hits = partial(
        _find_contamination, _broadcast_benchmark(benchmark, block_bytes), window
    )
    n_hit = aggregate(
        "hit_spans", lit(0).cast("bigint"), lambda acc, s: acc + s.end - s.start
    )
    return frames.with_batch_columns(
        docs, ["text"], find_hits, schema, SHARD_BYTES
    ).withColumns(
        {
            "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
            "n_hit": n_hit,
            "contaminated": size("hit_spans") > 0,
        }
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Filter out the ``docs`` that ``mark_contamination`` would flag, preserving the schema."""
    flag_col = frames.unique_column_name(docs, "is_hit")
    broadcast = _broadcast_benchmark(benchmark, block_bytes)

    def flag_batch(texts: pa.Array) -> dict:
        return {
            flag_col: _find_contamination(broadcast, window, texts)["longest_match"] > 0
        }

    flagged = frames.with_batch_columns(
        docs, ["text"], flag_batch, f"{flag_col} boolean", SHARD_BYTES
    )
    return flagged.where(~col(flag_col)).drop(flag_col)


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """For each suffix of each item, find its longest prefix that occurs anywhere in the corpus.

    Returns ``item_id`` (as a string), ``item_word`` (where the suffix starts), the match's
    ``n_words``, and its location as ``doc_id`` and ``doc_word``. Ties are broken by the smallest
    location, null ids first. Matches shorter than ``min_words`` are omitted.
    """
    schema = "item_id string, item_word bigint, n_words bigint, doc_id bigint, doc_word bigint"
    find_longest = partial(
        _find_longest_matches, _broadcast_benchmark(benchmark, block_bytes), min_words
    )
    by_shard = frames.map_slices(
        docs.select("doc_id", "text"), find_longest, schema, SHARD_BYTES
    )
    best = F.min(struct(-col("n_words"), "n_words", "doc_id", "doc_word")).alias("best")
    merged = by_shard.groupBy("item_id", "item_word").agg(best)
    return merged.select(
        "item_id", "item_word", "best.n_words", "best.doc_id", "best.doc_word"
    )


class _BroadcastBenchmark(NamedTuple):
    """The broadcast ``blocks``, and the number of words in the ``longest_item``."""

    blocks: list[Broadcast]
    longest_item: int


class _BlockSearch(NamedTuple):
    """The search ``steps`` for one benchmark block against one shard.

    The block's items are concatenated, each followed by a separator. ``item`` and ``item_word`` map
    each position to its item index and its word offset within that item.
    """

    item_ids: pa.Array
    item_sizes: np.ndarray
    item: np.ndarray
    item_word: np.ndarray
    steps: Iterator[Matches]


class _Shard:
    """A suffix array index over a batch of whole documents."""

    def __init__(self, texts: pa.Array, benchmark: _BroadcastBenchmark):
        words = Texts.of(texts).lower_ascii().words(ALPHANUMERIC)
        token_ids, self.vocabulary = words.numbered()
        self.n_words = words.counts
        self.blocks = benchmark.blocks
        self.index = SuffixArray(token_ids, self.n_words, benchmark.longest_item)

    def searches(self) -> Iterator[_BlockSearch]:
        """Yield a search for each block, remapping its token ids to this shard's vocabulary."""
        for item_ids, sizes, token_ids, vocabulary, order in map(
            _read_uncached, self.blocks
        ):
            token_map = (
                pc.index_in(vocabulary, self.vocabulary).fill_null(-1).to_numpy()
            )
            query = np.insert(token_map[token_ids], np.cumsum(sizes), -1)
            locations = arrays.parent_indices(sizes + 1), arrays.concat_ranges(
                0, sizes + 1
            )
            yield _BlockSearch(
                item_ids, sizes, *locations, self.index.search_suffixes(query, order)
            )

    def occurrences(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the shard positions for the given suffix array ranges, concatenated in order."""
        return self.index.order[arrays.concat_ranges(low, high - low)]


def _broadcast_benchmark(benchmark: DataFrame, block_bytes: int) -> _BroadcastBenchmark:
    """Broadcast the distinct items as token ids, in blocks of about ``block_bytes`` of text."""
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    blocks = []
    max_words = 0
    for i in range(n_blocks):
        block = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == i
        ).toArrow()
        words = Texts.of(block["text"]).lower_ascii().words(ALPHANUMERIC)
        (token_ids, vocabulary), sizes = words.numbered(), words.counts
        max_words = max(max_words, sizes.max(initial=0))
        order = SuffixArray(token_ids, sizes, max_words).order
        payload = block["item_id"].combine_chunks(), sizes, token_ids, vocabulary, order
        blocks.append(benchmark.sparkSession.sparkContext.broadcast(payload))
    return _BroadcastBenchmark(blocks, max_words)


def _read_uncached(block: Broadcast) -> tuple:
    """Read a block from the executor's disk; ``value`` would cache every block in memory."""
    return (
        block.value if hasattr(block, "_value") else block.load_from_path(block._path)
    )


def _find_contamination(
    benchmark: _BroadcastBenchmark, window: int, texts: pa.Array
) -> dict:
    shard = _Shard(texts, benchmark)
    index, hit_docs, hit_ids = shard.index, [], []
    match_lengths = np.zeros(len(index.tokens), np.int64)
    for search in shard.searches():
        lengths, docs, items = _find_window_matches(shard, search, window)
        match_lengths = np.maximum(match_lengths, lengths)
        hit_docs.append(docs)
        hit_ids.append(search.item_ids.take(items))
    docs = np.concatenate(hit_docs)
    ids_by_doc = pa.concat_arrays(hit_ids).take(np.argsort(docs))

    positions = np.arange(len(match_lengths))
    covered = np.maximum.accumulate(positions + match_lengths) > positions
    span_docs, bounds = index.locate(np.flatnonzero(np.diff(covered, prepend=False)))
    spans = arrays.to_struct_array(start=bounds[::2], end=bounds[1::2])
    return {
        "n_words": shard.n_words,
        "hit_spans": arrays.group_by_parent(spans, span_docs[::2], len(texts)),
        "item_ids": arrays.group_by_parent(ids_by_doc, docs, len(texts)),
        "longest_match": np.maximum.reduceat(match_lengths, index.text_starts[:-1]),
    }


def _find_window_matches(
    shard: _Shard, search: _BlockSearch, window: int
) -> tuple[np.ndarray, ...]:
    """Return each position's longest match length covering a window, and the (doc, item) hits."""
    first_window_size = np.minimum(search.item_sizes[search.item], window)
    min_lengths = np.where(search.item_word == 0, first_window_size, window)
    match_lengths = np.zeros(len(shard.index.tokens), np.int64)
    hit_docs = [np.empty(0, np.int64)]
    hit_items = [np.empty(0, np.int64)]
    for length, patterns, low, high in search.steps:
        is_hit = min_lengths[patterns] <= length
        at_min_length = min_lengths[patterns] == length
        match_lengths[
            shard.occurrences(*arrays.distinct_pairs(low[is_hit], high[is_hit]))
        ] = length
        if at_min_length.any():
            windows = np.stack([search.item[patterns], low, high])[:, at_min_length]
            items, starts, ends = np.unique(windows, axis=1)
            hit_docs.append(shard.index.locate(shard.occurrences(starts, ends))[0])
            hit_items.append(np.repeat(items, ends - starts))
    return match_lengths, *arrays.distinct_pairs(
        np.concatenate(hit_docs), np.concatenate(hit_items)
    )


def _find_longest_matches(
    benchmark: _BroadcastBenchmark, min_words: int, doc_ids: pa.Array, texts: pa.Array
) -> dict:
    id_order = pc.array_sort_indices(doc_ids, null_placement="at_start")
    shard = _Shard(texts.take(id_order), benchmark)
    matches = pa.concat_batches(
        [
            _find_longest_prefixes(shard, search, max(min_words, 1))
            for search in shard.searches()
        ]
    )
    columns = dict(zip(matches.column_names, matches.columns))
    return columns | {"doc_id": doc_ids.take(id_order).take(matches["doc"])}


def _find_longest_prefixes(
    shard: _Shard, search: _BlockSearch, min_words: int
) -> pa.RecordBatch:
    lengths, low, high = np.zeros((3, len(search.item)), np.int64)
    for step in search.steps:
        lengths[step.patterns] = step.length
        low[step.patterns], high[step.patterns] = step.low, step.high
    matched = np.flatnonzero(lengths >= min_words)
    (low, high), inverse = np.unique(
        [low[matched], high[matched]], axis=1, return_inverse=True
    )
    first_positions = np.minimum.reduceat(
        shard.occurrences(low, high), arrays.lengths_to_offsets(high - low)[:-1]
    )
    docs, doc_word = shard.index.locate(first_positions[inverse.ravel()])
    return pa.record_batch(
        {
            "item_id": search.item_ids.take(search.item[matched]),
            "item_word": search.item_word[matched],
            "n_words": lengths[matched],
            "doc": docs,
            "doc_word": doc_word,
        }
    )
