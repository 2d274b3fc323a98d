"""Join quotes to a per-series lookup table, handling skew on ``series_id``."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from curvewright.session import MAX_BROADCAST_ROWS, shuffle_partitions

# Salt a skewed series into buckets of about an eighth of a task each to balance the load.
SALTS_PER_TASK = 8
SAMPLES_PER_SALT = 16


@dataclass(frozen=True)
class SeriesLookup:
    """A lookup table keyed by ``series_id``, joined by broadcast or with salting.

    Attributes:
        entries: A narrow table with one row per series.
        shares: The number of salt buckets per skewed series, or None for a broadcast join.
    """

    entries: DataFrame
    shares: DataFrame | None = None

    @classmethod
    def of(cls, entries: DataFrame, quotes: DataFrame) -> Self:
        """Choose a strategy for joining ``entries`` to ``quotes`` or any subset of them.

        The entries are broadcast if their row count is within the limit. Otherwise the quotes are
        sampled to detect skewed series. The sample does not affect the join result, and its size
        scales with the number of tasks rather than the data volume.
        """
        if entries.count() <= MAX_BROADCAST_ROWS:
            return cls(broadcast(entries))
        spark = quotes.sparkSession
        sample_size = shuffle_partitions(spark) * SALTS_PER_TASK * SAMPLES_PER_SALT
        sample = quotes.select("series_id").sample(
            sample_size / max(quotes.count(), sample_size), seed=0
        )
        n_salts = ceil(count("*") / SAMPLES_PER_SALT).alias("_n_shares")
        skewed_series = (
            sample.groupBy("series_id").agg(n_salts).where(col("_n_shares") > 1)
        )
        # Collect the salt counts so that both join sides and every retry use the same values.
        return cls(
            entries,
            spark.createDataFrame(skewed_series.toArrow(), skewed_series.schema),
        )

    def join(self, quotes: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner or left join on ``series_id``, salting skewed series by ``quote_id``."""
        if self.shares is None:
            return quotes.join(self.entries, "series_id", how)
        n_salts = coalesce("_n_shares", lit(1))
        salted = self._with_share(quotes, pmod(xxhash64("quote_id"), n_salts))
        replicated = self._with_share(
            self.entries, explode(sequence(lit(0), n_salts - 1))
        )
        return salted.join(replicated.hint("merge"), ["series_id", "_share"], how).drop(
            "_share"
        )

    def _with_share(self, rows: DataFrame, share: Column) -> DataFrame:
        with_salt_counts = rows.join(broadcast(self.shares), "series_id", "left")
        return with_salt_counts.withColumn("_share", share).drop("_n_shares")
