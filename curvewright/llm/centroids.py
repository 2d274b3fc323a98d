"""In-memory part of the vector index: balanced centroids and a nearest-neighbour search graph.

All vectors are unit length, and distances are squared Euclidean: ``2 - 2 * cosine``.
"""

from collections import deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from curvewright.llm import arrays

SPLIT_ROUNDS = 8

# Number of nearest neighbours each centroid links to per layer, and the size ratio between
# consecutive layers.
LINKS_PER_LAYER = 16
LAYER_GROWTH = 8

# Default minimum number of nearest visited centroids that the beam search expands, and the
# number of graph entry points per unit of beam width.
BEAM_WIDTH = 48
ENTRIES_PER_BEAM = 4

# Vector-to-centroid distance matrices are computed in blocks of this many cells.
BLOCK_CELLS = 1 << 20


class CentroidGraph(NamedTuple):
    """Layered graph of posting list ``centroids`` and the ``links`` to their neighbours.

    Centroids are stored in farthest-first order, so any prefix covers the data evenly: every
    cluster gets one centroid before any gets two. The layers are successively shorter prefixes.
    Links into coarse layers cross between clusters, while links into fine layers stay within one.
    """

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> "CentroidGraph":
        """Cluster distinct vectors into at most ``lists`` equal-sized lists and build the graph.

        Centroids that are not the nearest to any sample vector are dropped, so no list is empty.
        """
        centroids = _fit_balanced_centroids(sample, min(lists, len(sample)))
        centroids = centroids[
            arrays.distinct(_nearest_centroids(sample, centroids, 1)[0].ravel())
        ]
        layer = centroids = centroids[_farthest_first_order(centroids)]
        links = []
        while len(layer):
            links.append(_nearest_centroids(centroids, layer, LINKS_PER_LAYER)[0])
            layer = layer[
                : len(layer) // LAYER_GROWTH if len(layer) > BEAM_WIDTH else 0
            ]
        nearest_neighbour = links[0][:, :2][:, -1]
        return cls(
            centroids,
            np.hstack([*links, _build_reverse_edges(nearest_neighbour)]).astype(
                np.int32
            ),
        )

    def assign(
        self, vectors: np.ndarray, replicas: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign vectors to their nearest posting lists, returning (vector, list) index pairs.

        A boundary vector is replicated to other lists within ``ratio`` times the nearest distance.
        A list is skipped if its centroid is closer to an already selected centroid than to the
        vector, since a query that probes it would most likely probe the selected list too.
        """
        list_ids, distances = _nearest_centroids(vectors, self.centroids, replicas)
        selected = distances <= ratio * distances[:, :1]
        for j in range(1, list_ids.shape[1]):
            for i in range(j):
                centroid_distances = _paired_distances(
                    self.centroids[list_ids[:, i]], self.centroids[list_ids[:, j]]
                )
                selected[:, j] &= ~selected[:, i] | (
                    centroid_distances >= distances[:, j]
                )
        return np.nonzero(selected)[0], list_ids[selected]

    def select(
        self,
        queries: np.ndarray,
        ratio: float,
        min_lists: int,
        beam_width: int = BEAM_WIDTH,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the posting lists to probe, returning (query, list) index pairs.

        Each query probes its ``min_lists`` nearest lists, plus any within ``ratio`` times the
        nearest distance.
        """
        step = max(BLOCK_CELLS // len(self.centroids), 1)
        pairs = []
        for start in range(0, len(queries), step):
            distances = self._walk(
                queries[start : start + step], ratio, max(beam_width, min_lists)
            )
            pairs.append(
                np.argwhere(_within_ratio_mask(distances, ratio, min_lists))
                + [start, 0]
            )
        return tuple(np.vstack(pairs).T)

    def needed_ratios(self, queries: np.ndarray, min_lists: int) -> np.ndarray:
        """Return the minimum ratio for each query to probe each list, if the search visits it."""
        distances = _cosines_to_distances(queries @ self.centroids.T)
        ratios = distances / distances.min(axis=1, keepdims=True)
        return np.where(_within_ratio_mask(distances, 1, min_lists), 1, ratios)

    def _walk(self, queries: np.ndarray, ratio: float, beam_width: int) -> np.ndarray:
        """Run a beam search and return query-to-centroid distances, infinite where unvisited."""
        distances = np.full((len(queries), len(self.centroids)), np.inf)
        entry_points = slice(ENTRIES_PER_BEAM * beam_width)
        distances[:, entry_points] = _cosines_to_distances(
            queries @ self.centroids[entry_points].T
        )
        expanded = np.zeros(distances.shape, bool)
        while (
            frontier := _within_ratio_mask(distances, ratio, beam_width) & ~expanded
        ).any():
            expanded |= frontier
            query_idx, centroid_idx = np.nonzero(frontier)
            for links in self.links.T:
                unvisited = np.isinf(distances[query_idx, links[centroid_idx]])
                rows = query_idx[unvisited]
                neighbours = links[centroid_idx[unvisited]]
                distances[rows, neighbours] = _paired_distances(
                    queries[rows], self.centroids[neighbours]
                )
        return distances


def as_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return arrays.flatten_lists(embeddings)[0].reshape(len(embeddings), -1)


def distinct_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Normalise and deduplicate sample embeddings for ``CentroidGraph.fit``."""
    return np.unique(unit_vectors(as_matrix(embeddings)).astype(np.float32), axis=0)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero rows without overflow."""
    scaled = rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to a magnitude near 1, as doubles. Preserves cosines."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    return np.ldexp(vectors.astype(float), -exponents)


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    return np.maximum(2 - 2 * cosines, 1e-12)


def _paired_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _cosines_to_distances(np.einsum("ij,ij->i", left, right))


def _within_ratio_mask(
    distances: np.ndarray, ratio: float, min_count: int
) -> np.ndarray:
    kth = min(min_count, distances.shape[1]) - 1
    threshold = np.maximum(
        ratio * distances.min(axis=1), np.partition(distances, kth)[:, kth]
    )
    return (distances <= threshold[:, None]) & np.isfinite(distances)


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's ``count`` nearest centroid indices and distances, nearest first."""
    count = min(count, len(centroids))
    step = max(BLOCK_CELLS // len(centroids), 1)
    indices, distances = [], []
    for start in range(0, len(vectors), step):
        block = _cosines_to_distances(vectors[start : start + step] @ centroids.T)
        indices.append(np.argpartition(block, count - 1)[:, :count].copy())
        distances.append(np.take_along_axis(block, indices[-1], axis=1))
    order = np.argsort(np.vstack(distances), kind="stable")
    return tuple(
        np.take_along_axis(np.vstack(parts), order, axis=1)
        for parts in (indices, distances)
    )


def _farthest_first_order(centroids: np.ndarray) -> list[int]:
    """Return centroid indices in farthest-first traversal order (Gonzalez, 1985)."""
    points = centroids.astype(np.float32)
    max_similarity = np.full(len(centroids), -np.inf)
    order = []
    for _ in points:
        order.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[order[-1]])
        max_similarity[order[-1]] = np.inf
    return order


def _build_reverse_edges(targets: np.ndarray) -> np.ndarray:
    """Build two links per centroid that chain each target to all centroids pointing at it.

    An outlying centroid is not a near neighbour of any other, so it would otherwise be unreachable.
    """
    order = np.argsort(targets, kind="stable")
    links = np.repeat(np.arange(len(targets))[:, None], 2, axis=1)
    is_first = arrays.run_start_mask(targets[order])
    links[targets[order[is_first]], 0] = order[is_first]
    links[order[:-1][~is_first[1:]], 1] = order[~is_first]
    return links


def _fit_balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Fit centroids with bisecting k-means, splitting at fixed proportions to balance clusters."""
    centroids, clusters = [], deque([(sample, lists)])
    while clusters:
        points, n_lists = clusters.popleft()
        if n_lists == 1:
            centroid = points.mean(axis=0)
            centroids.append(centroid if centroid.any() else points[0])
            continue
        split_idx = len(points) * (n_lists // 2) // n_lists
        direction = points[-1] - points[0]
        for _ in range(SPLIT_ROUNDS):
            left, right = np.split(
                points[np.argpartition(points @ direction, split_idx)], [split_idx]
            )
            direction = right.mean(axis=0) - left.mean(axis=0)
        clusters += [(left, n_lists // 2), (right, n_lists - n_lists // 2)]
    return unit_vectors(np.array(centroids))
