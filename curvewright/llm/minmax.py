"""Shingle sets and their min-max hash signatures (Ji et al., 2013).

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard
similarity, and the same holds for the maximum. Using both halves the number of permutations per
signature. The estimate remains unbiased and has slightly lower variance, because the two values are
sampled without replacement.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from curvewright.llm import arrays
from curvewright.llm.texts import NON_SPACE, Texts, hash_ngrams

# Longer bands give fewer false positives but require more bands, each a shuffled row per document.
MAX_BANDS = 48
MAX_PERMUTATIONS_PER_BAND = 8


@dataclass(frozen=True)
class Banding:
    """LSH banding: ``bands`` keys per set, each hashed from ``permutations`` min-max pairs."""

    bands: int
    permutations: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "Banding":
        """Choose the longest bands whose false negative rate at ``threshold`` is <= ``miss_rate``."""
        for permutations in range(MAX_PERMUTATIONS_PER_BAND, 0, -1):
            collision_prob = threshold ** (2 * permutations)
            bands = (
                math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
                if collision_prob < 1
                else 1
            )
            if bands <= MAX_BANDS:
                break
        return cls(bands, permutations)

    def keys(self, shingles: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        """Return the LSH bucket keys of each set. Keys differ across bands; empty sets have none."""
        signatures = compute_signatures(
            shingles, sizes[sizes > 0], self.bands * self.permutations
        )
        position_bits = np.arange(signatures.shape[1], dtype=np.uint64) << np.uint64(32)
        by_band = arrays.splitmix64(signatures | position_bits).reshape(
            -1, self.bands, 2 * self.permutations
        )
        return arrays.to_list_array(
            by_band.sum(axis=2).view(np.int64).ravel(), self.bands * (sizes > 0)
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, and the size of each set.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words yields one shingle; a text with no words yields an empty set.
    """
    words = Texts.of(texts).lower_ascii().words(NON_SPACE)
    hashes, counts = hash_ngrams(words.hashes(), words.counts, shingle_words)
    sets = [
        arrays.distinct(text_hashes)
        for text_hashes in np.split(hashes, np.cumsum(counts)[:-1])
    ]
    return np.concatenate(sets), np.array([len(shingle_set) for shingle_set in sets])


def compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, permutations: int
) -> np.ndarray:
    """Return one row per non-empty set, interleaving the minimum and maximum of each permutation."""
    values = shingles.astype(np.uint32)
    starts = arrays.lengths_to_offsets(sizes)[:-1]
    seeds = arrays.splitmix64(np.arange(permutations)).view(np.uint32).reshape(-1, 2)
    signatures = np.empty((2 * permutations, len(sizes)), np.uint32)
    permuted = np.empty_like(values)
    for i, (mask, multiplier) in enumerate(seeds):
        np.bitwise_xor(values, mask, out=permuted)
        permuted *= multiplier | np.uint32(1)
        signatures[2 * i] = np.minimum.reduceat(permuted, starts)
        signatures[2 * i + 1] = np.maximum.reduceat(permuted, starts)
    return signatures.T
