"""Whitening of embeddings by their principal components.

The scatter of all distinct vectors around their mean is factored by a pivoted Cholesky
decomposition; one-sided Jacobi rotations then turn the columns of the triangular factor until
they are orthogonal. Their squared lengths are the eigenvalues, and the columns themselves,
brought to length one, the components. Working on the factor keeps small eigenvalues accurate
(Veselic and Hari, "A note on a one-sided Jacobi algorithm", Numerische Mathematik 1989).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.vectors import in_steps, is_finite, of_common_length, rows_of
from folio.session import materialize

MOST_SWEEPS = 60
RESULT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
          "explained double, identity_error double")


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A matrix L with L @ L.T = ``scatter``, with one column per rank."""
    size = len(scatter)
    factor, left = np.zeros((size, size)), np.diag(scatter).astype(np.float64)
    least = size * np.finfo(np.float64).eps * left.max(initial=0)
    for k in range(size):
        pivot = int(np.argmax(left))
        if left[pivot] <= least:
            return factor[:, :k]
        column = scatter[:, pivot] - factor[:, :k] @ factor[pivot, :k]
        factor[:, k] = np.where(left > 0, column, 0) / np.sqrt(left[pivot])
        factor[pivot, k] = np.sqrt(left[pivot])
        left = np.maximum(left - factor[:, k]**2, 0)
        left[pivot] = 0
    return factor


def rotate_columns(factor: np.ndarray) -> np.ndarray:
    """Turn pairs of columns until all are orthogonal; returned as rows, the longest first.

    In each turn every column is in one pair, as in a round-robin tournament, so that all
    pairs of a turn are rotated together.
    """
    rows = np.concatenate((factor.T, np.zeros((factor.shape[1] % 2, len(factor)))))
    order, half = np.arange(len(rows)), len(rows) // 2
    close = len(factor) * np.finfo(np.float64).eps
    for _ in range(MOST_SWEEPS):
        turned = False
        for _ in range(len(rows) - 1):
            one, two = order[:half], order[half:][::-1]
            first, second = rows[one], rows[two]
            a, b, both = (np.einsum("ij,ij->i", *pair)
                          for pair in ((first, first), (second, second), (first, second)))
            skew = np.abs(both) > close * np.sqrt(a * b)
            if skew.any():
                turned = True
                slope = (b - a)[skew] / (2 * both[skew])
                tangent = np.where(slope >= 0, 1, -1) / (np.abs(slope) + np.hypot(1, slope))
                cosine = (1 / np.hypot(1, tangent))[:, None]
                sine = cosine * tangent[:, None]
                rows[one[skew]] = cosine * first[skew] - sine * second[skew]
                rows[two[skew]] = sine * first[skew] + cosine * second[skew]
            order = np.concatenate((order[:1], order[-1:], order[1:-1]))
        if not turned:
            break
    length = np.einsum("ij,ij->i", rows, rows)
    return rows[np.argsort(-length, kind="stable")][:factor.shape[1]]


def _column_sums(vectors: DataFrame, size: int) -> tuple[int, list[int]]:
    """The number of vectors (column ``x``) and their exact sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * (size + 1)
        for batch in batches:
            x = rows_of(batch["x"], size)
            # Halves of 32 bits cannot overflow a batch's sum.
            high, low = (x >> 32).sum(axis=0).tolist(), (x & 0xFFFFFFFF).sum(axis=0).tolist()
            total = [t + (h << 32) + l for t, h, l in zip(total, [0, *high], [len(x), *low])]
        yield pa.record_batch({"place": pa.array(range(size + 1), pa.int32()),
                               "total": pa.array([Decimal(t) for t in total], pa.decimal128(38, 0))})

    sums = vectors.select("x").mapInArrow(add, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total"))
    count, *total = (int(row[1]) for row in sorted(sums.collect()))
    return count, total


def _scatter(vectors: DataFrame, size: int, turn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of ``turn(x)`` with itself over all vectors.

    Each task adds up a matrix of its own; the matrices are added cell by cell.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            turned = turn(rows_of(batch["x"], size))
            total = total + turned.T @ turned
        if np.ndim(total):
            cells = np.flatnonzero(np.triu(np.ones_like(total)))
            yield pa.record_batch({"cell": pa.array(cells), "total": pa.array(total.ravel()[cells])})

    cells = vectors.select("x").mapInArrow(add, "cell long, total double").groupBy("cell").agg(F.sum("total")).toPandas()
    width = int(np.sqrt(cells["cell"].max() + 1))
    upper = np.zeros(width * width)
    upper[cells["cell"]] = cells.iloc[:, 1]
    upper = upper.reshape(width, width)
    return upper + np.triu(upper, 1).T


def squared_deviations(x: np.ndarray, count: int, total: list[int]) -> list[int]:
    """For each row the exact sum of ``(count * x - total)**2`` over its components."""
    largest = max(int(x.max(initial=0)), -int(x.min(initial=0)))
    if largest * max(largest * len(total), sum(map(abs, total))) >= 2**62:
        x = x.astype(object)  # whole numbers of any size
    squares, products = (x * x).sum(axis=1), x @ np.array(total, x.dtype)
    rest = sum(t * t for t in total)
    return [count * (count * a - 2 * b) + rest for a, b in zip(squares.tolist(), products.tolist())]


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Each vector's place on the leading ``components``, scaled to variance one.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not looked at. Components
    are fitted on the distinct vectors in steps of 1/256, each counted once, however often it
    occurs. There is one row per vector and component: ``component`` (from 1), ``n`` distinct
    vectors, ``deviation`` (the exact squared distance from the mean, times n squared; null
    from 39 digits on), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error`` (how far the covariance of the whitened distinct vectors is from
    the identity at most).

    Null vectors, those with null or non-finite components, and those whose length differs
    from the commonest one's have no rows. Repeated rows each have theirs, null ids stay null.
    Where vectors vary in fewer directions, there are fewer components, and none if all are
    equal. The driver holds matrices with a row and a column per dimension, whatever the
    number of vectors.
    """
    spark = vectors.sparkSession
    usable = vectors.where(is_finite(F.col("embedding"))).select(F.col("vec_id").cast("long"),
                                                                  in_steps(F.col("embedding")).alias("x"))
    usable, size = of_common_length(usable, "x")
    if not size:
        return spark.createDataFrame([], RESULT)
    distinct = materialize(usable.select("x").distinct())
    count, total = _column_sums(distinct, size)
    mean = np.array([t / count for t in total])
    scatter = _scatter(distinct, size, lambda x: x - mean)
    found = rotate_columns(pivoted_cholesky(scatter))[:components]
    if not len(found):
        return spark.createDataFrame([], RESULT)
    length = np.sqrt(np.einsum("ij,ij->i", found, found))
    project = (found / length[:, None]).T / (length / np.sqrt(count))
    explained = length**2 / np.trace(scatter)
    error = float(np.abs(_scatter(distinct, size, lambda x: (x - mean) @ project) / count - np.eye(len(found))).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = rows_of(batch["x"], size)
            deviation = [Decimal(d) if d < 10**38 else None for d in squared_deviations(x, count, total)]
            rows = np.repeat(np.arange(len(x)), len(found))
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(pa.array(rows)),
                "component": pa.array(np.tile(np.arange(1, len(found) + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(rows), count)),
                "deviation": pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(rows)),
                "whitened": pa.array(((x - mean) @ project).ravel()),
                "explained": pa.array(np.tile(explained, len(x))),
                "identity_error": pa.array(np.full(len(rows), error))})

    return usable.mapInArrow(place, RESULT)
