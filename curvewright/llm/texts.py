"""Vectorised tokenisation, n-grams and hashing over a batch of texts stored in one byte array."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from curvewright.llm import arrays


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Byte classes for tokenisation. Both include all non-ASCII bytes, so characters are never split.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts: text ``i`` is ``raw[offsets[i]:offsets[i + 1]]``."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.combine_chunks()
        if len(strings) == 0:
            return cls(b"", np.zeros(1, np.int64))
        filled = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        return cls(bytes(memoryview(data)[bounds[0] : bounds[-1]]), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        """A ``uint8`` view of the raw bytes."""
        return np.frombuffer(self.raw, np.uint8)

    def lower_ascii(self) -> "Texts":
        """Lowercase ASCII letters, preserving all byte offsets."""
        return Texts(self.raw.lower(), self.offsets)

    def flag(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in the given ``byte_class``."""
        return np.frombuffer(self.raw.translate(class_table), bool)

    def words(self, class_table: bytes) -> "Spans":
        """Tokenise each text into maximal runs of bytes in the given ``byte_class``."""
        in_word = np.concatenate([[False], self.flag(class_table), [False]])
        same_word = in_word[:-1] & in_word[1:]
        same_word[self.offsets] = False
        starts = np.flatnonzero(in_word[1:] ^ same_word)
        ends = np.flatnonzero(in_word[:-1] ^ same_word)
        return Spans(self, starts, ends)

    def cut_before(self, mask: np.ndarray) -> "Spans":
        """Split into spans before each byte selected by ``mask`` and at text boundaries."""
        is_boundary = np.append(mask, True)
        is_boundary[self.offsets] = True
        positions = np.flatnonzero(is_boundary)
        return Spans(self, positions[:-1], positions[1:])


@dataclass(frozen=True)
class Spans:
    """Ordered, non-empty byte ranges within a batch of texts."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(np.searchsorted(self.starts, self.texts.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span."""
        return arrays.hash_spans(self.texts.data, self.starts, self.ends)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the spans and return the indices and the dictionary."""
        bounds = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.raw)
        )
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.texts.raw)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        encoded = spans_and_gaps.take(2 * np.arange(len(self))).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def hash_ngrams(
    tokens: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every n-gram of ``size`` tokens in concatenated sequences with lengths ``counts``.

    A non-empty sequence shorter than ``size`` yields one n-gram. Returns the hashes and the number
    of n-grams per sequence.
    """
    ngram_counts = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    starts = arrays.lengths_to_offsets(counts + size - 1)
    padded = np.zeros(starts[-1] + size - 1, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], counts)] = tokens
    hashes = np.zeros(starts[-1], np.uint64)
    for step in range(size):
        hashes = arrays.splitmix64(hashes + padded[step : step + len(hashes)])
    return hashes[arrays.concat_ranges(starts[:-1], ngram_counts)], ngram_counts
