"""Nearest codebook entry search for many short integer subvectors, using a prefix trie.

Squared distance is a sum over dimensions, so subvectors with a common prefix share a partial sum.
Each trie node holds the distance from its prefix to every entry. It is computed once, from the
parent's distance, and duplicate subvectors map to a single leaf.
"""

from collections.abc import Iterator

import numpy as np

# Number of adjacent nodes that the traversal processes in one vectorised operation.
NODES_PER_STEP = 512


class PartTrie:
    """A trie of the distinct rows of ``parts`` in lexicographic order, one level per dimension.

    Attributes:
        leaves: The distinct subvectors.
        weights: The number of input rows per leaf.
        leaf_of: The leaf index of each input row.
        values: Per level, the component that each node appends to its prefix.
        parents: Per level, the index of each node's parent, in ascending order.
    """

    def __init__(self, parts: np.ndarray) -> None:
        order = np.lexsort(parts.T[::-1])
        sorted_parts = parts[order]
        # A row starts a new node at every level from its first mismatch with the previous row.
        is_new_node = np.ones(sorted_parts.shape, bool)
        is_new_node[1:] = np.logical_or.accumulate(
            sorted_parts[1:] != sorted_parts[:-1], axis=1
        )
        paths = np.column_stack(
            [np.zeros(len(parts), int), np.cumsum(is_new_node, axis=0) - 1]
        )
        self.values = [
            sorted_parts[mask, level] for level, mask in enumerate(is_new_node.T)
        ]
        self.parents = [paths[mask, level] for level, mask in enumerate(is_new_node.T)]
        self.leaves = sorted_parts[is_new_node[:, -1]]
        self.weights = np.bincount(paths[:, -1])
        self.leaf_of = np.empty(len(parts), int)
        self.leaf_of[order] = paths[:, -1]

    def nearest(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's nearest entry (lowest index on ties) and its squared distance."""
        minima = [
            (batch.argmin(axis=1), batch.min(axis=1)) for batch in self._walk(codebook)
        ]
        entries, distances = map(np.concatenate, zip(*minima))
        return entries, distances

    def totals(self, codebook: np.ndarray) -> np.ndarray:
        """Return, per entry, the count of rows nearest to it followed by their vector sum."""
        totals = np.zeros((len(codebook), 1 + codebook.shape[1]), np.int64)
        weighted = np.column_stack([self.weights, self.weights[:, None] * self.leaves])
        np.add.at(totals, self.nearest(codebook)[0], weighted)
        return totals

    def _walk(self, codebook: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of distances from the leaves to all entries, in leaf order.

        Depth-first traversal keeps only one batch of distances per level in memory.
        """
        root_distances = np.zeros((1, len(codebook)), np.int64)
        stack = self._steps_below(0, 0, root_distances)
        while stack:
            level, nodes, first_parent, parent_distances = stack.pop()
            distances = parent_distances[self.parents[level][nodes] - first_parent]
            distances += np.square(self.values[level][nodes, None] - codebook[:, level])
            if level + 1 == len(self.values):
                yield distances
            else:
                stack += self._steps_below(level + 1, nodes.start, distances)

    def _steps_below(
        self, level: int, first_parent: int, above: np.ndarray
    ) -> list[tuple]:
        """Batch the children of consecutive parents, reversed so a stack pops them in order."""
        start, end = np.searchsorted(
            self.parents[level], [first_parent, first_parent + len(above)]
        )
        return [
            (
                level,
                slice(batch_start, min(batch_start + NODES_PER_STEP, end)),
                first_parent,
                above,
            )
            for batch_start in reversed(range(start, end, NODES_PER_STEP))
        ]
