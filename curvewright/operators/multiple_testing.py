"""Multiple-testing correction to control the false discovery rate across markets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from curvewright.operators.long_series import WHOLE, RunningAggregate, BlockedSeries
from curvewright.session import checkpoint


def with_q_values(
    tests: DataFrame, family_keys: Sequence[str], test_id: str
) -> DataFrame:
    """Add ``q_value``: the ``p_value`` adjusted within its family (Benjamini and Hochberg, 1995).

    The q-value is the lowest false discovery rate at which the test is significant. Null p-values
    are excluded and get a null q-value. Families grow with the data, so they are ranked in blocks.

    Args:
        tests: The test results.
        family_keys: The columns that identify a family of tests.
        test_id: A column that uniquely identifies a test within its family.
    """
    checkpointed = checkpoint(tests)
    p_value = col("p_value")
    non_null = checkpointed.where(p_value.isNotNull()).withColumn(
        "_descending", -p_value
    )
    size = col("_size")
    rank = col("_size") - col("_from_top") + 1
    adjusted = (
        BlockedSeries.of(
            non_null, family_keys, ["_descending", test_id], has_copies=False
        )
        .fold(
            _from_top=RunningAggregate(F.sum, lit(1)),
            _size=RunningAggregate(F.sum, lit(1), WHOLE),
        )
        .fold(q_value=RunningAggregate(F.min, p_value * size / rank))
        .rows.select(*tests.columns, "q_value")
    )
    return adjusted.unionByName(
        checkpointed.where(p_value.isNull()), allowMissingColumns=True
    )
