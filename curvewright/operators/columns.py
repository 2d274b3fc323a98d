"""Add expensive columns without re-evaluating them in downstream filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Predicate pushdown inlines a regular column's expression at every reference in a filter. Spark
    does not do this for the output of a generator.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(values)))
