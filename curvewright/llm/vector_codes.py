"""Compress embeddings to one byte per subvector using product quantisation (Jégou et al., 2011).

Each vector is quantised to integers and split into ``parts`` equal-length subvectors. Each subspace
has a codebook, fitted by k-means over all rows. A vector's code holds the index of the nearest
centroid for each of its subvectors.

Vectors are never shuffled. Each task searches a trie of its distinct subvectors, so duplicates
share one leaf, and emits only a count and a sum per centroid. The driver holds only the codebooks.

Input rows have ``vec_id`` and ``embedding`` columns. Rows are skipped if the vector is null or has
a null or non-finite component. Rows are not deduplicated. All vectors, including empty ones, are
zero-padded to the maximum length, rounded up to a multiple of ``parts``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, size

from curvewright.llm import arrays, frames
from curvewright.llm.integer_vectors import SCALE, is_usable, quantise
from curvewright.llm.part_trie import PartTrie

PARTS = 16
ENTRIES = 64
ITERATIONS = 2

# Bytes of vector data per trie. Larger tries have longer shared prefixes.
TRIE_BYTES = 8 << 20


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids indexed by (subspace, centroid, dimension), at ``scale`` steps per unit."""

    entries: np.ndarray
    scale: int


def fit_codebooks(
    vectors: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    iterations: int = ITERATIONS,
    scale: int = SCALE,
) -> Codebooks:
    """Fit one codebook per subspace by k-means, seeded from the rows with the smallest ids.

    Means are rounded down, and empty clusters keep their centroid. Null ids sort last, and ties on
    id are broken by embedding. With fewer rows than ``entries``, each row seeds one centroid.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError(
            "A code needs at least one part, and from 1 to 256 entries per part."
        )
    valid_df = vectors.where(is_usable())
    seeds_df = valid_df.orderBy(asc_nulls_last("vec_id"), "embedding").limit(entries)
    max_dim = valid_df.agg(F.max(size("embedding"))).first()[0] or 1
    padded_dim = parts * math.ceil(max_dim / parts)
    seed_vectors = quantise(
        seeds_df.select("embedding").toArrow()["embedding"], scale, padded_dim
    )
    codebooks = Codebooks(np.stack(np.hsplit(seed_vectors, parts)), scale)
    for _ in range(iterations if len(seed_vectors) else 0):
        codebooks = _update_codebooks(valid_df.select("embedding"), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return the valid rows with their ``code`` (one byte per subvector) and squared ``error``.

    Ties go to the lowest centroid index. The error is measured in quantised units.
    """
    broadcast = vectors.sparkSession.sparkContext.broadcast(codebooks.entries)
    scale = codebooks.scale

    def encode(embeddings: pa.Array) -> dict:
        codes, errors = [], 0
        for trie, codebook in _iter_part_tries(embeddings, broadcast.value, scale):
            centroid_ids, distances = trie.nearest(codebook)
            codes.append(centroid_ids[trie.leaf_of].astype(np.uint8))
            errors += distances[trie.leaf_of]
        buffers = [None, pa.py_buffer(np.column_stack(codes).tobytes())]
        packed = pa.Array.from_buffers(pa.binary(len(codes)), len(embeddings), buffers)
        return {"code": packed, "error": errors}

    valid_df = vectors.where(is_usable())
    return frames.with_batch_columns(
        valid_df, ["embedding"], encode, "code binary, error bigint", TRIE_BYTES
    )


def decode_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``decoded``: the vector reconstructed from ``code`` in original units; empty for nulls."""
    broadcast = encoded_df.sparkSession.sparkContext.broadcast(codebooks.entries)
    scale = codebooks.scale

    def decode(codes: pa.Array) -> dict:
        is_valid = codes.is_valid().to_numpy(zero_copy_only=False)
        parts, _, sub_dim = broadcast.value.shape
        centroid_ids = np.frombuffer(b"".join(codes.drop_null().to_pylist()), np.uint8)
        values = broadcast.value[
            np.arange(parts), centroid_ids.reshape(is_valid.sum(), parts)
        ]
        return {
            "decoded": arrays.to_list_array(
                values.ravel() / scale, is_valid * parts * sub_dim
            )
        }

    return frames.with_batch_columns(
        encoded_df, ["code"], decode, "decoded array<double>"
    )


def _iter_part_tries(
    embeddings: pa.Array, entries: np.ndarray, scale: int
) -> Iterator[tuple[PartTrie, np.ndarray]]:
    """Return an iterator of (subvector trie, codebook) pairs, one per subspace."""
    parts, _, sub_dim = entries.shape
    quantised = quantise(embeddings, scale, parts * sub_dim)
    return zip(map(PartTrie, np.hsplit(quantised, parts)), entries)


def _update_codebooks(embeddings: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration for all codebooks in a single scan."""
    spark = embeddings.sparkSession
    scale = codebooks.scale
    broadcast = spark.sparkContext.broadcast(codebooks.entries)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1, np.int64)
        for batch in batches:
            for chunk in frames.split_batch(batch, TRIE_BYTES):
                tries = _iter_part_tries(chunk["embedding"], broadcast.value, scale)
                totals = totals + np.ravel(
                    [trie.totals(codebook) for trie, codebook in tries]
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    frames.configure_arrow_batch_size(spark)
    partial_totals_df = embeddings.mapInArrow(
        aggregate_partition, "cell bigint, total bigint"
    )
    cell_totals = (
        partial_totals_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    broadcast.unpersist()
    parts, entries, sub_dim = codebooks.entries.shape
    totals = np.zeros((parts, entries, 1 + sub_dim), np.int64)
    totals.put(cell_totals["cell"].to_numpy(), cell_totals["total"].to_numpy())
    counts, sums = totals[..., :1], totals[..., 1:]
    return Codebooks(
        np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries), scale
    )
