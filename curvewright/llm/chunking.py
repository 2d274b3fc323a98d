"""Content-defined chunking with a gear rolling hash.

The gear hash is updated as ``hash = 2 * hash + GEAR[byte]`` in 16 bits, so it depends only on the
last 16 bytes. A chunk ends where the hash is a strict local maximum within ``radius`` bytes. An
insertion therefore only shifts nearby boundaries, and chunk sizes are more uniform than with a bit
mask: longer than ``radius``, and ``2 * radius + 1`` bytes on average (Bjorner, Blass and Gurevich,
2010).

A *window* is a fixed number of consecutive words. Its *inner chunks* are those whose boundaries
depend only on bytes inside the window, so they are the same for every occurrence. A window may have
no inner chunks if its words are very short, or if it repeats a short phrase so that the maxima tie.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curvewright.llm import arrays, frames
from curvewright.llm.texts import NON_SPACE, Spans, Texts

RADIUS = 20
GEAR_TABLE = arrays.splitmix64(np.arange(256)).astype(np.uint16)

# Larger than the byte length of any text.
TEXT_TAG_STRIDE = 2**32


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash after each byte, doubling the hash window from 1 to 16 bytes."""
    hashes = GEAR_TABLE[data]
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def split_into_chunks(texts: Texts, radius: int = RADIUS) -> Spans:
    """Split each text into chunks that cover it, independently of other texts in the batch."""
    padding = max(radius, 8 * GEAR_TABLE.itemsize)
    is_text = np.insert(
        np.ones(len(texts.raw), bool), np.repeat(texts.offsets, padding), False
    )
    padded = np.zeros(len(is_text), np.uint8)
    padded[is_text] = texts.data
    hashes = gear_hashes(padded) * is_text

    rolling_max, width = hashes, 1
    while width < radius:
        step = min(width, radius - width)
        rolling_max = np.maximum(rolling_max[:-step], rolling_max[step:])
        width = width + step
    follows_peak = np.zeros(len(hashes) + 1, bool)
    neighbour_max = np.maximum(rolling_max[: -radius - 1], rolling_max[radius + 1 :])
    follows_peak[radius + 1 : -radius] = hashes[radius:-radius] > neighbour_max
    return texts.cut_before(follows_peak[:-1][is_text])


def chunk_digests(chunks: Spans, context_bytes: int) -> np.ndarray:
    """Hash each chunk with up to ``context_bytes`` on either side, plus its offsets in that span.

    Including context prevents short chunks of common words from matching by chance.
    """
    text_indices = arrays.parent_indices(chunks.counts)
    offsets = chunks.texts.offsets
    starts = np.maximum(chunks.starts - context_bytes, offsets[text_indices])
    ends = np.minimum(chunks.ends + context_bytes, offsets[text_indices + 1])
    boundary_hashes = arrays.splitmix64(
        (chunks.starts - starts) << 32 | ends - chunks.ends
    )
    return (arrays.hash_spans(chunks.texts.data, starts, ends) + boundary_hashes).view(
        np.int64
    )


def chunk_positions(chunks: Spans, digests: np.ndarray) -> np.ndarray:
    """Return each chunk's start offset in its text, plus ``TEXT_TAG_STRIDE`` times the text's tag.

    The tag is derived from the digests, and distinguishes texts whose rows have the same id.
    """
    text_indices = arrays.parent_indices(chunks.counts)
    sums = np.zeros(len(chunks.texts), np.int64)
    np.add.at(sums, text_indices, digests)
    return (sums % 2**31 * TEXT_TAG_STRIDE - chunks.texts.offsets[:-1])[
        text_indices
    ] + chunks.starts


def content_chunks(
    docs: DataFrame, window_words: int, radius: int = RADIUS
) -> DataFrame:
    """Return the ``doc_id`` and the distinct chunks of each ``text``, in order of first occurrence.

    Chunks are returned as parallel arrays: ``digests``, ``places`` (position of first occurrence)
    and ``followers``. Every window whose inner chunks start with a given chunk also contains at
    least the next ``followers`` chunks in the list; -1 means there is no such window.
    ``has_bare_window`` is true if any window has no inner chunk. Null and empty texts have no chunks.
    """

    def chunk_batch(doc_ids: pa.Array, texts: pa.Array) -> dict:
        chunks = split_into_chunks(Texts.of(texts), radius)
        text_indices = arrays.parent_indices(chunks.counts)
        digests = chunk_digests(chunks, radius)
        codes = pa.array(digests + text_indices).dictionary_encode().indices.to_numpy()
        is_first = arrays.run_start_mask(np.maximum.accumulate(codes))
        counts = np.bincount(text_indices[is_first], minlength=len(texts))
        windows = Windows.of(chunks, window_words, radius)
        bare_window_docs = arrays.parent_indices(windows.spans.counts)[
            windows.low == windows.high
        ]
        return {
            "doc_id": doc_ids,
            "digests": arrays.to_list_array(digests[is_first], counts),
            "places": arrays.to_list_array(
                chunk_positions(chunks, digests)[is_first], counts
            ),
            "followers": arrays.to_list_array(
                _min_successor_counts(windows, codes), counts
            ),
            "has_bare_window": np.bincount(bare_window_docs, minlength=len(texts)) > 0,
        }

    schema = (
        "doc_id bigint, digests array<bigint>, places array<bigint>, followers array<int>, "
        "has_bare_window boolean"
    )
    return frames.map_slices(
        docs.select(col("doc_id").cast("bigint"), "text"), chunk_batch, schema
    )


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``size`` consecutive ``words``; window ``i`` starts at word ``firsts[i]``.

    The inner chunks of window ``i`` have indices in the half-open range ``[low[i], high[i])``.
    """

    words: Spans
    size: int
    firsts: np.ndarray
    spans: Spans
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, chunks: Spans, size: int, radius: int) -> Self:
        """Build the windows of texts that were split into ``chunks`` with the given ``radius``."""
        words = chunks.texts.words(NON_SPACE)
        counts = words.counts
        first_words = arrays.concat_ranges(
            arrays.lengths_to_offsets(counts)[:-1], (counts - size + 1).clip(0)
        )
        spans = Spans(
            words.texts, words.starts[first_words], words.ends[first_words + size - 1]
        )
        low = np.searchsorted(
            chunks.starts - radius - 8 * GEAR_TABLE.itemsize, spans.starts
        )
        high = np.searchsorted(chunks.ends + radius, spans.ends, "right")
        return cls(words, size, first_words, spans, low, np.maximum(low, high))

    def digests(self) -> np.ndarray:
        """Hash each window's words, including the whitespace between them."""
        return _window_digests(self.words, self.size)[self.firsts].view(np.int64)

    def anchors(self, chunk_digests: np.ndarray) -> np.ndarray:
        """Return each window's minimizer, shared by all its duplicates and most adjacent windows.

        This is the minimum digest of its inner chunks or, if it has none, of its half-size n-grams.
        """
        bounds = np.column_stack([self.low, self.high]).ravel()
        min_digests = np.minimum.reduceat(np.append(chunk_digests, 0), bounds)[::2]
        half = (self.size + 1) // 2
        fallback = _sliding_reduce(
            _window_digests(self.words, half), self.size - half + 1, np.minimum
        )
        return np.where(
            self.low < self.high, min_digests, fallback[self.firsts].view(np.int64)
        )


def _min_successor_counts(windows: Windows, codes: np.ndarray) -> np.ndarray:
    """Return each distinct chunk's minimum successor count over windows starting with it, or -1.

    ``codes`` maps each chunk to its index in the deduplicated list. Counting stops where a text
    repeats itself, because its chunks then no longer follow the order of that list.
    """
    low, high = (
        bound[windows.low < windows.high] for bound in (windows.low, windows.high)
    )
    run_ends = np.append(np.flatnonzero(np.diff(codes) != 1), len(codes))
    last = np.minimum(high - 1, run_ends[np.searchsorted(run_ends, low)])
    min_counts = np.full(codes.max(initial=-1) + 1, len(codes))
    np.minimum.at(min_counts, codes[low], last - low)
    return np.where(min_counts < len(codes), min_counts, -1)


def _window_digests(words: Spans, size: int) -> np.ndarray:
    if size == 1:
        return words.hashes()
    bigram_hashes = arrays.hash_spans(
        words.texts.data, words.starts[:-1], words.ends[1:]
    )
    return _sliding_reduce(
        bigram_hashes, size - 1, lambda left, right: arrays.splitmix64(left) + right
    )


def _sliding_reduce(values: np.ndarray, size: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``size`` values by doubling. The two halves may overlap."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
