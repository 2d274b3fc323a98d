"""DataFrame utilities shared by the corpus operators."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    getbit,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from curvewright.llm import arrays
from curvewright.session import shuffle_partitions

# Approximate input size per batch function call. This bounds the memory used by its arrays and
# keeps them in the CPU cache. A larger row is passed unsplit, as a single-row slice.
SLICE_BYTES = 1 << 20

# Spark holds several off-heap copies of each batch it sends to Python. The default batch size suits
# narrow rows, but whole documents fill it, so this limit is applied unless the session sets its
# own.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20

# With one salt per four tasks, a hot key with a third of all rows is split into buckets of about
# one task's share. Each group tracks its salts in bigint bitmasks.
TASKS_PER_SALT = 4
SALTS_PER_MASK = 64

# Takes one Arrow array per input column, and returns equal-length arrays keyed by column name.
BatchFunction = Callable[..., Mapping[str, np.ndarray | pa.Array | list]]


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing = {name.lower() for name in rows.columns}
    while candidate in existing:
        candidate += "_"
    return candidate


def to_utf8_bytes(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def with_batch_columns(
    rows: DataFrame,
    input_cols: Sequence[str | Column],
    batch_fn: BatchFunction,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to ``input_cols``, one result per row.

    Only the input columns are sent to Python. Output columns replace any with the same name.
    """
    output_schema = StructType.fromDDL(schema)
    map_batch = _make_slice_mapper(batch_fn, output_schema, slice_bytes)
    configure_arrow_batch_size(rows.sparkSession)

    @arrow_udf(output_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map_batch(pa.RecordBatch.from_struct_array(batch))

    result_col = unique_column_name(rows, "result")
    # Wrapping the UDF in explode stops Spark from inlining it into later filters, so it runs once.
    computed = rows.withColumn(result_col, explode(array(compute(struct(*input_cols)))))
    return computed.withColumns(
        {name: col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def map_slices(
    rows: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to each slice of ``rows``, producing any number of rows of ``schema``."""
    output_schema = StructType.fromDDL(schema)
    map_batch = _make_slice_mapper(batch_fn, output_schema, slice_bytes)
    configure_arrow_batch_size(rows.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(pa.RecordBatch.from_struct_array, map_batch(batch))

    return rows.mapInArrow(compute, output_schema)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a limit."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def split_batch(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each slice is a single row or at most ``slice_bytes``."""
    if len(batch) > 1 and batch.nbytes > slice_bytes:
        yield from split_batch(batch[: len(batch) // 2], slice_bytes)
        yield from split_batch(batch[len(batch) // 2 :], slice_bytes)
    elif len(batch):
        yield batch


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, summary: Sequence[Column], having: Column
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    Unlike a window function, this never shuffles a whole group to one task: partial aggregates are
    merged, then joined back to the rows on key and salt.
    """
    salted = with_salt(rows, salt_by)
    groups = salted.groupBy(key).agg(*summary, collect_salts(salted)).where(having)
    return salted.join(explode_salts(groups), [key, "salt"]).drop("salt")


def with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    """Add a ``salt`` column that distributes a hot key's rows by a hash of the ``salt_by`` column.

    The number of salts scales with the session's number of shuffle partitions.
    """
    n_masks = math.ceil(
        shuffle_partitions(rows.sparkSession) / (TASKS_PER_SALT * SALTS_PER_MASK)
    )
    salt = pmod(xxhash64(salt_by), lit(n_masks * SALTS_PER_MASK)).cast("int")
    return rows.withColumn("salt", salt).withMetadata("salt", {"masks": n_masks})


def collect_salts(salted: DataFrame) -> Column:
    """Aggregate the distinct salts in a group of ``salted`` into ``salts``, a bitmask array."""
    mask_index = expr(f"salt div {SALTS_PER_MASK}")
    bit = expr(f"shiftleft(1L, salt % {SALTS_PER_MASK})")
    mask_indices = range(salted.schema["salt"].metadata["masks"])
    return array(*(bit_or(when(mask_index == i, bit)) for i in mask_indices)).alias(
        "salts"
    )


def explode_salts(groups: DataFrame) -> DataFrame:
    """Explode each group to one row per salt it uses, so small groups are barely replicated."""

    def decode_mask(mask: Column, mask_index: Column) -> Column:
        bits = F.filter(
            lit(list(range(SALTS_PER_MASK))), lambda bit: getbit(mask, bit) == 1
        )
        salts = transform(bits, lambda bit: mask_index * SALTS_PER_MASK + bit)
        return when(mask.isNotNull(), salts).otherwise(array())

    used_salts = flatten(transform("salts", decode_mask))
    return groups.withColumn("salt", explode(used_salts)).drop("salts")


def _make_slice_mapper(
    batch_fn: BatchFunction, output_schema: StructType, slice_bytes: int
) -> Callable[[pa.RecordBatch], Iterator[pa.StructArray]]:
    names = output_schema.names
    result_type = to_arrow_type(output_schema)

    def map_batch(batch: pa.RecordBatch) -> Iterator[pa.StructArray]:
        for batch_slice in split_batch(batch, slice_bytes):
            result = batch_fn(*batch_slice.columns)
            yield arrays.to_struct_array(**{name: result[name] for name in names}).cast(
                result_type
            )

    return map_batch
