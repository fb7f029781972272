"""Vectors as exact integers: components are floored to multiples of 1/256.

Sums and inner products of such vectors do not depend on the order of addition, so results
are the same however the rows are dealt over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256


def is_finite(vector: Column) -> Column:
    """True for arrays that hold neither null nor NaN nor an infinite component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite)


def in_steps(vector: Column) -> Column:
    """Each component, as a double, in whole steps of 1/256."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def of_common_length(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows whose ``column`` has the commonest length (the smaller one on a tie), and that length.

    Without rows, or with empty arrays only, the length is 0.
    """
    sizes = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("n")).count()
    most = sizes.orderBy(F.desc("count"), "n").take(1)
    length = most[0]["n"] if most else 0
    return vectors.where(F.size(column) == length), length


def rows_of(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
