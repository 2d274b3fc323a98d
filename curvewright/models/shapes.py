"""Cluster yield curve shapes across all markets and dates with k-means.

Centroids are initialised from quantile buckets of the 2s10s spread, a data-driven equivalent of the
fixed regimes. Lloyd's iterations never worsen that initial solution and need no random seed.
MLlib's DataFrame k-means doesn't accept initial centroids, so each iteration is implemented here as
an aggregation that returns one row per cluster.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from curvewright.functions.numeric import power_of_two_scale
from curvewright.operators.curve import with_spreads
from curvewright.operators.long_series import RunningAggregate, BlockedSeries
from curvewright.schema import PANEL_KEY, YIELDS
from curvewright.session import cached

FEATURE_COLUMNS = ("spread_2s5s", "spread_2s10s", "spread_2s30s")
SLOPE_INDEX = FEATURE_COLUMNS.index("spread_2s10s")

# Yields are scaled to this many bits so that sums of spreads cannot overflow.
MAX_YIELD_BITS = 940

Centroid = tuple[float, ...]


def cluster_curve_shapes(
    panel: DataFrame, n_clusters: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Return the cluster and distance to the cluster mean for each row with all four yields.

    Clusters are numbered by ascending slope, most inverted first. Iteration stops once the fraction
    of rows closer to another cluster's mean than to their own is at most ``tolerance``.
    """
    complete = panel.dropna(subset=list(YIELDS))
    n_rows, max_abs = complete.agg(
        count("*"), F.max(greatest(*map(F.abs, YIELDS)))
    ).first()
    scale = power_of_two_scale(max_abs, MAX_YIELD_BITS)
    scaled = complete.withColumns({name: col(name) * scale for name in YIELDS})
    curves = with_spreads(scaled).select(*PANEL_KEY, *FEATURE_COLUMNS)
    pooled = curves.withColumn("pool", lit(0))
    ordered = BlockedSeries.of(
        pooled, ["pool"], [FEATURE_COLUMNS[SLOPE_INDEX], *PANEL_KEY], has_copies=False
    )
    ranked = ordered.fold(rank=RunningAggregate(F.sum, lit(1))).rows
    bucketed = ranked.groupBy(
        *FEATURE_COLUMNS, _ntile_from_rank(n_rows, n_clusters).alias("band")
    )
    with cached(bucketed.agg(count("*").alias("weight"))) as points:
        centroids, means = _fit_kmeans(points, n_clusters, tolerance * n_rows)
    by_slope = sorted(range(len(means)), key=lambda index: means[index][SLOPE_INDEX])
    assignment = lit(None).cast("struct<cluster_no int, distance double>")
    for cluster_no, index in enumerate(by_slope, start=1):
        distance = _distance(means[index]) / scale
        candidate = struct(
            lit(cluster_no).alias("cluster_no"), distance.alias("distance")
        )
        assignment = when(col("nearest") == index, candidate).otherwise(assignment)
    assigned = curves.withColumn("nearest", _nearest_centroid(centroids)).withColumn(
        "shape", assignment
    )
    return assigned.select(*PANEL_KEY, "shape.*")


def _fit_kmeans(
    points: DataFrame, n_clusters: int, max_reassigned: float
) -> tuple[list[Centroid], list[Centroid]]:
    """Run k-means to convergence; return the assignment centroids and resulting cluster means."""
    distinct_points = [
        tuple(row)
        for row in points.select(*FEATURE_COLUMNS).distinct().take(n_clusters + 1)
    ]
    if len(distinct_points) <= n_clusters:
        return sorted(distinct_points), sorted(distinct_points)
    centroids, _ = _update_centroids(points, col("band"), col("band"))
    seen = []
    previous = None
    while True:
        while len(centroids) < n_clusters:
            centroids = [*centroids, _farthest_point(points, centroids)]
            previous = None
        means, n_reassigned = _update_centroids(
            points,
            _nearest_centroid(centroids),
            _nearest_centroid(previous or centroids),
        )
        # Repeated centroids mean that any remaining movement is floating-point error.
        if previous and (n_reassigned <= max_reassigned or centroids in seen):
            return previous, centroids
        seen.append(centroids)
        previous, centroids = centroids, means


def _update_centroids(
    points: DataFrame, cluster: Column, previous_cluster: Column
) -> tuple[list[Centroid], int]:
    """Return the mean of each non-empty cluster and the number of rows that changed cluster."""
    weight = col("weight")
    clusters = (
        points.withColumns({"cluster": cluster, "former": previous_cluster})
        .groupBy("cluster")
        .agg(
            array(
                *(
                    F.sum(col(feature) * weight) / F.sum(weight)
                    for feature in FEATURE_COLUMNS
                )
            ).alias("mean"),
            F.sum(when(col("cluster") != col("former"), weight).otherwise(0)).alias(
                "moved"
            ),
        )
        .collect()
    )
    return [tuple(row.mean) for row in sorted(clusters)], sum(
        row.moved for row in clusters
    )


def _farthest_point(points: DataFrame, centroids: Sequence[Centroid]) -> Centroid:
    """Return the point farthest from its nearest centroid, used to reseed an empty cluster."""
    distance = array_min(_distances(centroids))
    return tuple(
        points.orderBy(distance.desc(), *FEATURE_COLUMNS)
        .select(*FEATURE_COLUMNS)
        .first()
    )


def _ntile_from_rank(n_rows: int, n_buckets: int) -> Column:
    """Compute ``ntile`` from the ``rank`` column, avoiding a single-partition window."""
    size, remainder = divmod(n_rows, n_buckets)
    starts = (bucket * size + min(bucket, remainder) for bucket in range(n_buckets))
    return sum((col("rank") > start).cast("int") for start in starts)


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = _distances(centroids)
    return array_position(distances, array_min(distances)) - 1


def _distances(centroids: Sequence[Centroid]) -> Column:
    return array(*(_distance(centroid) for centroid in centroids)).cast("array<double>")


def _distance(centroid: Centroid) -> Column:
    """Compute Euclidean distance with ``hypot``, since squaring could overflow or underflow."""
    offsets = (
        f"{feature} - double('{x!r}')" for feature, x in zip(FEATURE_COLUMNS, centroid)
    )
    return expr(reduce("hypot({}, {})".format, offsets))
