"""A suffix array over the words of a shard, built by prefix doubling (Manber and Myers, 1993)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from curvewright.llm import arrays


class Matches(NamedTuple):
    """Suffixes in range ``low[i]:high[i]`` match the first ``length`` words of ``patterns[i]``."""

    length: int
    patterns: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array over concatenated texts, sorted by at least the first ``depth`` words.

    ``word_ids`` holds non-negative IDs, ``counts[i]`` of them for text ``i``. Each text is
    terminated by a unique sentinel so that matches cannot cross text boundaries.
    """

    def __init__(self, word_ids: np.ndarray, counts: np.ndarray, depth: int):
        sentinels = word_ids.max(initial=0) + 1 + np.arange(len(counts))
        self.tokens = np.insert(word_ids.astype(np.int64), np.cumsum(counts), sentinels)
        self.text_starts = arrays.lengths_to_offsets(counts + 1)
        self.order = _sort_suffixes(self.tokens, depth)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the word offset within that text for each position."""
        text_indices = np.searchsorted(self.text_starts, positions, side="right") - 1
        return text_indices, positions - self.text_starts[text_indices]

    def search_suffixes(
        self, query: np.ndarray, order: np.ndarray | None = None
    ) -> Iterator[Matches]:
        """Binary-search all suffixes of ``query`` at once, extending matches by one word per step.

        Negative IDs never match, and ``query`` must end with one. Patterns are identified by their
        start offset in ``query``; the last step that yields a pattern gives its longest match.

        Adjacent patterns with a common prefix share one search, so if ``order`` lists the start
        offsets in suffix order, each distinct prefix is searched only once.
        """
        patterns = (
            np.flatnonzero(query >= 0) if order is None else order[query[order] >= 0]
        )
        low = np.zeros_like(patterns)
        high = np.full_like(patterns, len(self.order))
        length = 0
        while len(patterns):
            word_ids = query[patterns + length]
            is_first = arrays.run_start_mask(word_ids) | arrays.run_start_mask(low)
            word_ids = word_ids[is_first]
            low = low[is_first]
            high = high[is_first]
            run_ids = np.cumsum(is_first) - 1
            low = self._first_at_least(word_ids, length, low, high)
            low, high = (
                low[run_ids],
                self._first_at_least(word_ids + 1, length, low, high)[run_ids],
            )
            found = low < high
            patterns = patterns[found]
            low = low[found]
            high = high[found]
            length = length + 1
            yield Matches(length, patterns, low, high)

    def _first_at_least(
        self, word_ids: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below = self.tokens[self.order[middle] + offset] < word_ids[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied after each round."""
    order = np.arange(len(tokens))
    rank = tokens.copy()
    tied, width = np.arange(len(tokens)), 1
    while len(tied) and width < max(depth, 2):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + width, mode="clip")
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_first = arrays.run_start_mask(keys[key_order])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(is_first, tied, 0))
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        width = 2 * width
    return order
