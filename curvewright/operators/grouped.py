"""Apply a NumPy function to each group, for recursions and linear algebra that SQL can't express.

Each group is loaded into one task's memory, so callers must pass groups of bounded size. A market's
history qualifies: it has at most one row per calendar day, regardless of table size.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curvewright.schema import PANEL_KEY

# A routine's output, keyed by column name. Scalars are repeated on every row and NaN becomes null.
Columns = Mapping[str, ArrayLike]


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    routine: Callable[[pa.Table], Columns | None],
    schema: str,
) -> DataFrame:
    """Call ``routine`` once per group. It may omit the key columns, or return None for no rows."""
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def apply(group: pa.Table) -> pa.Table:
        result = routine(group)
        if result is None:
            return arrow_schema.empty_table()
        return _to_arrow_table(
            {key: group[key][0].as_py() for key in keys} | dict(result), arrow_schema
        )

    return rows.groupBy(*keys).applyInArrow(apply, result_schema)


def apply_per_market(
    panel: DataFrame,
    input_cols: Sequence[str],
    routine: Callable[..., Columns | None],
    schema: str,
) -> DataFrame:
    """Call ``routine`` once per market, passing ``input_cols`` as arrays in date order.

    The result has ``market_id`` followed by the columns of ``schema``.
    """

    def apply(history: pa.Table) -> Columns | None:
        history = history.sort_by("obs_date")
        return routine(*(history[name].to_numpy() for name in input_cols))

    projected = panel.select(*dict.fromkeys([*PANEL_KEY, *input_cols]))
    return map_groups(projected, ["market_id"], apply, f"market_id bigint, {schema}")


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    arrays = np.broadcast_arrays(
        *(np.atleast_1d(columns[name]) for name in schema.names)
    )
    arrow_arrays = [
        pa.array(np.ascontiguousarray(values), from_pandas=True).cast(field.type)
        for values, field in zip(arrays, schema)
    ]
    return pa.Table.from_arrays(arrow_arrays, schema=schema)
