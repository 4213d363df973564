"""Whitening of embeddings: uncorrelated components of unit variance.

1. Tasks add up the vectors' components; sums and means are exact.
2. Tasks add up the products of centred components, the scatter matrix.
3. Pivoted Cholesky factors that matrix.  Its size is that of one vector
   squared, whatever the number of vectors, so this is small local work.
4. One-sided Jacobi rotates pairs of the triangular factor's columns until all
   are orthogonal.  Their squared lengths are then the eigenvalues, and the
   columns divided by their lengths the components.  The scatter matrix itself
   is never diagonalised, so small eigenvalues keep their digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from seekframe.llm.tables import saved, unused_name

#: Components beyond this count as it, so that whole numbers fit 64 bits.
LARGEST = float(1 << 61)
#: Partial sums are added in groups of so many tasks first.
SHARES = 32


class Fit(NamedTuple):
    """``n`` vectors with ``sums`` of components; ``components`` are the columns
    of unit length by falling ``eigenvalues`` of the covariance, whose diagonal adds up to ``trace``."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T`` equal to a positive semidefinite
    ``matrix``; it is lower triangular up to the order of its rows, with one
    column for each step that leaves some of a row's own variance."""
    left, rows = np.diag(matrix).copy(), []
    least = len(matrix) * np.finfo(float).eps * left
    factor = np.zeros((len(matrix), 0))
    open_rows = np.ones(len(matrix), bool)
    while True:
        open_rows &= left > least
        if not open_rows.any():
            return factor
        pivot = int(np.argmax(np.where(open_rows, left, -1)))
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[rows] = 0
        column[pivot] = np.sqrt(left[pivot])
        factor = np.column_stack([factor, column])
        left -= column**2
        open_rows[pivot] = False
        rows.append(pivot)


def orthogonal_columns(factor: np.ndarray, most_sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, longest first.

    A sweep meets every pair of columns once, in rounds of disjoint pairs, each
    a few array operations.
    """
    width = factor.shape[1]
    columns = np.vstack([factor.T, np.zeros((width % 2, len(factor)))])
    order = np.arange(len(columns))
    for _ in range(most_sweeps):
        turned = False
        for _ in range(max(0, len(columns) - 1)):
            a, b = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            x, y = columns[a], columns[b]
            xx, yy, xy = (np.einsum("ij,ij->i", *pair) for pair in ((x, x), (y, y), (x, y)))
            apart = np.abs(xy) > len(factor) * np.finfo(float).eps * np.sqrt(xx * yy)
            if apart.any():
                turned = True
                slope = (yy[apart] - xx[apart]) / (2 * xy[apart])
                tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
                cosine = (1 / np.hypot(1, tangent))[:, None]
                sine = cosine * tangent[:, None]
                columns[a[apart]] = cosine * x[apart] - sine * y[apart]
                columns[b[apart]] = sine * x[apart] + cosine * y[apart]
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not turned:
            break
    length = np.einsum("ij,ij->i", columns, columns)
    return columns[np.argsort(-length, kind="stable")[:width]].T


def whole_numbers(vector: str | Column, scale: int, offset: int) -> Column:
    """Each component x as floor(``scale`` * x) + ``offset``; null for a vector that is null or holds a null, infinite or NaN."""
    v = F.col(vector) if isinstance(vector, str) else vector
    v = v.cast("array<double>")
    sound = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(v, lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), scale * x))).cast("bigint") + offset))


def matrix_of(column: pa.Array) -> np.ndarray:
    """The rows of a list column of equal lengths."""
    return np.asarray(column.flatten()).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def lists_of(matrix: np.ndarray) -> pa.ListArray:
    """A list column with the rows of a matrix."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()), pa.array(matrix.reshape(-1)))


def scaled_deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums, exact; Python integers where 64 bits are too few."""
    fits = max(int(np.abs(x).max(initial=0)) * n, max(map(abs, sums), default=0)) < 1 << 62
    return x * n - np.array(sums, np.int64) if fits else x.astype(object) * n - np.array(sums, object)


def squared_lengths(rows: np.ndarray) -> list[int | None]:
    """Exact sum of squares of each row; null where it exceeds 64 bits."""
    fits = rows.dtype != object and int(np.abs(rows).max(initial=0)) ** 2 * max(1, rows.shape[1]) < 1 << 63
    total = ((rows if fits else rows.astype(object)) ** 2).sum(axis=1)
    return [x if x < 1 << 63 else None for x in total.tolist()]


def added_rows(parts: DataFrame) -> np.ndarray:
    """Sum of the matrices that tasks send as rows (``row``, ``value``)."""

    def add(table: pa.Table) -> pa.Table:
        total = matrix_of(table.column("value").combine_chunks()).sum(axis=0)
        return pa.table({"row": table.column("row")[:1], "value": lists_of(total[None])})

    schema = "row int, value array<double>"
    some = parts.withColumn("share", F.spark_partition_id() % SHARES).groupBy("row", "share").applyInArrow(add, schema)
    rows = some.groupBy("row").applyInArrow(add, schema).orderBy("row").toArrow()  # one row a component
    return matrix_of(rows.column("value").combine_chunks())


def send_rows(total: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), lists_of(total)], ["row", "value"])


def fit(rows: DataFrame, width: int) -> Fit:
    """Sums, covariance and components of whole-number vectors ``x`` of ``width`` components."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width, object)
        for batch in batches:
            x = matrix_of(batch.column(0))
            small = int(np.abs(x).max(initial=0)) * len(x) < 1 << 63
            n, total = n + len(x), total + (x if small else x.astype(object)).sum(axis=0).astype(object)
        if n:
            yield pa.RecordBatch.from_pydict({"place": pa.array(range(width), pa.int32()), "n": [n] * width, "total": [str(t) for t in total]})

    added = rows.select("x").mapInArrow(add_up, "place int, n bigint, total string").groupBy("place")
    held = added.agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()  # one row a component
    if not held:
        return Fit(0, [0] * width, np.zeros(0), np.zeros((width, 0)), 0.0)
    n, sums = held[0]["n"], [int(r["total"]) for r in held]

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            centred = scaled_deviations(matrix_of(batch.column(0)), n, sums).astype(float) / n
            total = centred.T @ centred + (0 if total is None else total)
        yield from send_rows(total)

    covariance = added_rows(rows.select("x").mapInArrow(scatter, "row int, value array<double>")) / n
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = np.einsum("ij,ij->j", columns, columns)
    return Fit(n, sums, eigenvalues, columns / np.sqrt(eigenvalues), float(np.trace(covariance)))


def whiten(vectors: DataFrame, *, vector: str = "embedding", scale: int = 1024, offset: int = 0, components: int | None = None, into: str = "white") -> DataFrame:
    """Rows of ``vectors`` with a struct column ``into`` added:

    * ``whitened``: the centred vector's projections on the first ``components``
      (all by default), each divided by its standard deviation;
    * ``explained``: each component's share of the whole variance;
    * ``n``: vectors fitted, which are all rows returned;
    * ``deviation``: the squared length of n times the centred vector, exact,
      null where it exceeds 64 bits.

    A component x of a vector counts as floor(``scale`` * x) + ``offset``.
    Rows whose vector is null or holds a null, infinite or NaN component are
    left out; a shorter vector counts as filled up with zeros.  Repeated rows
    each count.  Components without variance are left out: vectors that are all
    equal, or a single one, have empty arrays.  An empty table stays empty.
    """
    if into != unused_name(vectors, into):
        raise ValueError(f"the vectors already have a column {into}")
    x = unused_name(vectors, "x")
    kept = vectors.withColumn(x, whole_numbers(vector, scale, offset)).where(F.col(x).isNotNull())
    width = kept.agg(F.coalesce(F.max(F.size(x)), F.lit(0))).first()[0]
    filled = F.slice(F.concat(x, F.array_repeat(F.lit(offset).cast("bigint"), width)), 1, width) if width else F.col(x)
    kept = saved(kept.withColumn(x, filled), "whole_vectors")
    fitted = fit(kept.select(F.col(x).alias("x")), width)
    count = len(fitted.eigenvalues) if components is None else min(components, len(fitted.eigenvalues))
    explained = fitted.eigenvalues[:count] / (fitted.trace or 1)
    project = fitted.components[:, :count] / np.sqrt(fitted.eigenvalues[:count])
    sent = vectors.sparkSession.sparkContext.broadcast((fitted.n, fitted.sums, project))
    doubles = T.ArrayType(T.DoubleType())
    added = T.StructType([T.StructField("whitened", doubles), T.StructField("explained", doubles), T.StructField("n", T.LongType()), T.StructField("deviation", T.LongType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, projection = sent.value
        for batch in batches:
            if batch.num_rows:
                apart = scaled_deviations(matrix_of(batch.column(batch.num_columns - 1)), n, sums)
                white = (apart.astype(float) / n) @ projection
                columns = [lists_of(white), lists_of(np.tile(explained, (len(white), 1))), pa.array(np.full(len(white), n)), pa.array(squared_lengths(apart), pa.int64())]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.StructArray.from_arrays(columns, added.names)], [*batch.schema.names[:-1], into])

    return kept.mapInArrow(apply, T.StructType([*vectors.schema.fields, T.StructField(into, added)]))


def identity_error(whitened: DataFrame, column: str = "white.whitened") -> float | None:
    """How far the covariance of whitened vectors is from the identity: the
    largest absolute entry of the difference, or null without components."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:  # a column of ones adds up the components and the rows
                x = np.column_stack([matrix_of(batch.column(0)), np.ones(batch.num_rows)])
                total = x.T @ x + (0 if total is None else total)
        yield from send_rows(total)

    rows = whitened.select(F.col(column).alias("value")).where(F.size("value") > 0).mapInArrow(scatter, "row int, value array<double>")
    total = added_rows(rows)
    if total.size < 2:
        return None
    n, mean = total[-1, -1], total[-1, :-1] / total[-1, -1]  # means of centred vectors are zero but for rounding
    return float(np.abs(total[:-1, :-1] / n - np.outer(mean, mean) - np.eye(len(mean))).max())
