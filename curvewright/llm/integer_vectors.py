"""Integer-quantised embeddings, for exact distances and inner products.

Each component ``x`` is quantised to ``floor(scale * x)``. Results are then independent of summation
order and partitioning, so task retries are deterministic.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall

from curvewright.llm import arrays

SCALE = 256

# The squared distance between two vectors below this squared norm fits in a bigint.
MAX_SQUARED_LENGTH = 2**61


def is_usable(embedding_col: str = "embedding") -> Column:
    """Check that the vector is non-null and has no null or non-finite components."""
    return forall(embedding_col, lambda value: F.abs(value) < math.inf)


def quantise(
    embeddings: pa.Array | pa.ChunkedArray, scale: int, width: int
) -> np.ndarray:
    """Quantise valid vectors to rows of ``width`` integers, zero-padding shorter vectors.

    Raises:
        ValueError: If a vector is longer than ``width``, or too large for exact arithmetic.
    """
    values, lengths = arrays.flatten_lists(embeddings)
    if lengths.max(initial=0) > width:
        raise ValueError(
            f"A vector has {lengths.max()} components, but only {width} are expected."
        )
    quantised = np.zeros((len(lengths), width))
    with np.errstate(over="ignore"):
        quantised[np.arange(width) < lengths[:, None]] = np.floor(
            scale * values.astype(float)
        )
        if (
            np.einsum("ij,ij->i", quantised, quantised).max(initial=0)
            >= MAX_SQUARED_LENGTH
        ):
            raise ValueError(
                f"A vector times {scale} is too large for 64 bits; lower the scale."
            )
    return quantised.astype(np.int64)
