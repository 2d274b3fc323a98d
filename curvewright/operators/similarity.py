"""Find highly correlated markets with locality-sensitive hashing (LSH) instead of a cross join.

Each market's returns are hashed to a short signature with one bit per random hyperplane
(Charikar, 2002). Markets that match on every bit of a *band* share a bucket. Within a bucket,
comparing signatures prunes nearly every market; only the remaining candidates are joined to their
histories to compute exact cosine similarity. False negatives are possible, false positives are not.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, posexplode, sqrt, var_pop

from curvewright.operators.fx import daily_returns
from curvewright.operators.grouped import Columns
from curvewright.operators.tiles import (
    MARKETS_PER_PART,
    Tile,
    compare_in_tiles,
    pack_histories,
    unpack_histories,
)
from curvewright.operators.timeline import BY_MARKET
from curvewright.session import checkpoint

SIGNATURE_BITS = 1024
MARKETS_PER_BUCKET = 128
MIN_BAND_BITS = 4

# Tolerance above the expected signature mismatch rate of a similar pair, in standard errors.
SIGNATURE_MARGIN = 4.5

BUCKET_KEY = ["band", "bucket"]


def correlated_markets(
    panel: DataFrame,
    min_similarity: float = 0.8,
    min_returns: int = 60,
    miss_rate: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Find market pairs whose centred returns have a cosine similarity >= ``min_similarity``.

    ``miss_rate`` is the false negative rate at the threshold; it is lower for more similar pairs.
    """
    vectors = checkpoint(_unit_vectors(panel, min_returns))
    mismatch_prob = math.acos(min_similarity) / math.pi
    bands = _choose_bands(vectors.count(), 1 - mismatch_prob, miss_rate, seed)
    standard_error = math.sqrt(mismatch_prob * (1 - mismatch_prob) / SIGNATURE_BITS)
    max_mismatch = mismatch_prob + SIGNATURE_MARGIN * standard_error

    def find_candidates(tile: Tile) -> Columns:
        pairs = tile.pair_ids(_candidate_pairs(tile, bands, max_mismatch))
        market_ids = np.union1d(pairs["market_a"], pairs["market_b"])
        signatures = tile.members["signature"].to_numpy()[
            np.isin(tile.market_ids, market_ids)
        ]
        return {"market_id": market_ids, "signature": signatures}

    def verify_candidates(tile: Tile) -> Columns:
        _, (weights,) = unpack_histories(tile.members["history"], "weight")
        weights = np.nan_to_num(weights)
        similarities = weights[tile.left] @ weights[tile.right].T
        is_similar = _candidate_pairs(tile, bands, max_mismatch) & (
            similarities >= min_similarity
        )
        return {**tile.pair_ids(is_similar), "similarity": similarities[is_similar]}

    signatures_df = checkpoint(_compute_signatures(vectors, bands, seed))
    bucketed = signatures_df.select(
        "market_id", "signature", posexplode("buckets").alias(*BUCKET_KEY)
    )
    candidates = compare_in_tiles(
        bucketed,
        BUCKET_KEY,
        find_candidates,
        "band int, bucket bigint, market_id bigint, signature binary",
    )
    # Deduplicate, since a bucket that spans several tiles can emit the same market more than once.
    with_histories = checkpoint(candidates.distinct()).join(
        vectors.hint("merge"), "market_id"
    )
    return compare_in_tiles(
        with_histories,
        BUCKET_KEY,
        verify_candidates,
        "market_a bigint, market_b bigint, similarity double",
    )


def _unit_vectors(panel: DataFrame, min_returns: int) -> DataFrame:
    """Centre and L2-normalise each market's returns, giving one ``weight`` per day."""
    daily_return = col("return_daily")
    market_window = BY_MARKET.whole
    moments = {
        "n": count(daily_return),
        "mean": avg(daily_return),
        "variance": var_pop(daily_return),
    }
    return (
        daily_returns(panel)
        .withColumns(
            {name: moment.over(market_window) for name, moment in moments.items()}
        )
        .where((col("n") >= min_returns) & (col("variance") > 0))
        .withColumn(
            "weight", (daily_return - col("mean")) / sqrt(col("n") * col("variance"))
        )
        .transform(pack_histories, "weight")
    )


def _choose_bands(
    n_markets: int, match_prob: float, miss_rate: float, seed: int
) -> np.ndarray:
    """Sample the signature bit indices of each band. Band size and count grow with ``n_markets``."""
    n_bits = max(MIN_BAND_BITS, (n_markets // MARKETS_PER_BUCKET).bit_length())
    n_bands = math.ceil(-math.log(miss_rate) / match_prob**n_bits)
    rng = np.random.default_rng(seed)
    return np.array(
        [rng.choice(SIGNATURE_BITS, n_bits, replace=False) for _ in range(n_bands)]
    )


def _compute_signatures(vectors: DataFrame, bands: np.ndarray, seed: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), MARKETS_PER_PART):
                markets = batch.slice(start, MARKETS_PER_PART)
                days, (weights,) = unpack_histories(markets["history"], "weight")
                bits = (
                    np.nan_to_num(weights).astype(np.float32) @ _hyperplanes(days, seed)
                    > 0
                )
                yield pa.record_batch(
                    {
                        "market_id": markets["market_id"],
                        "signature": [
                            row.tobytes() for row in np.packbits(bits, axis=1)
                        ],
                        "buckets": list(_hash_to_buckets(bits, bands)),
                    }
                )

    schema = "market_id bigint, signature binary, buckets array<bigint>"
    return vectors.mapInArrow(hash_batches, schema)


def _hyperplanes(days: np.ndarray, seed: int) -> np.ndarray:
    """Generate random hyperplanes, seeded per day so that every task gets the same coordinates."""
    rngs = (np.random.default_rng([seed, day % 2**32]) for day in days.tolist())
    return np.array(
        [rng.standard_normal(SIGNATURE_BITS, dtype=np.float32) for rng in rngs]
    )


def _hash_to_buckets(bits: np.ndarray, bands: np.ndarray) -> np.ndarray:
    return bits[:, bands] @ (1 << np.arange(bands.shape[1]))


def _candidate_pairs(tile: Tile, bands: np.ndarray, max_mismatch: float) -> np.ndarray:
    """Return a mask of pairs with similar signatures that did not collide in an earlier band."""
    packed = np.frombuffer(
        b"".join(tile.members["signature"].to_pylist()), dtype=np.uint8
    )
    bits = np.unpackbits(packed).reshape(-1, SIGNATURE_BITS)
    signs = bits.astype(np.float32) * 2 - 1
    mismatch = (1 - signs[tile.left] @ signs[tile.right].T / SIGNATURE_BITS) / 2
    candidates = tile.distinct_pairs() & (mismatch <= max_mismatch)
    for prior_buckets in _hash_to_buckets(
        bits, bands[: tile.members["band"][0].as_py()]
    ).T:
        if not candidates.any():
            break
        candidates &= prior_buckets[tile.left, None] != prior_buckets[tile.right]
    return candidates
