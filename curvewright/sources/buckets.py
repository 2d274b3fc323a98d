"""Parquet tables bucketed by market: shuffle once on write so downstream queries don't have to.

Each bucket is one file, sorted by market and date. Windows and aggregations by market need no
shuffle, and tables with the same number of buckets are co-partitioned.

Spark supports bucketing only for catalog tables. A table is therefore registered only while a
write runs or a read is planned, so no persistent metastore is required.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curvewright.schema import PANEL_KEY
from curvewright.sources.folders import qualify_path


def write_by_market(table: DataFrame, folder: str, buckets: int) -> StructType:
    """Write a table keyed by market and date to a new directory, bucketed by market."""
    spark = table.sparkSession
    writer = table.repartition(buckets, "market_id").write.bucketBy(
        buckets, "market_id"
    )
    with _temp_table_name(spark) as table_name:
        writer.sortBy(*PANEL_KEY).saveAsTable(
            table_name, format="parquet", path=qualify_path(spark, folder)
        )
    return table.schema


def read_by_market(
    spark: SparkSession, folder: str, schema: StructType, buckets: int
) -> DataFrame:
    """Read a bucketed table written by ``write_by_market`` in this or an earlier session."""
    escaped_path = qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet CLUSTERED BY (market_id) "
            f"SORTED BY ({', '.join(PANEL_KEY)}) INTO {buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        # Strip table qualifiers from the columns, or a union won't detect the co-partitioning.
        return spark.table(table_name).toDF(*schema.names)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files are preserved."""
    table_name = f"by_market_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
