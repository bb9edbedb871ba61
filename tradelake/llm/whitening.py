"""Whiten embeddings: turn them so that their leading components are uncorrelated, each with variance 1.

Vectors are rounded to integers, so all sums are exact and depend on no order.
Only squares are ever summed: of every dimension, and of the sum of every two
dimensions.  A covariance follows by polarisation,
``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``.
What the driver receives is one total for every two dimensions, whatever the
number of vectors; there the matrix is put together and its eigenvectors taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelake.llm.frames import without
from tradelake.session import stage

ADDED = "component int, n long, deviation long, whitened double, explained double, identity_error double"
LONG = 1 << 63


@dataclass
class Whitening:
    """n fitted vectors; in integers per dimension the centre and what the vectors' sum has beyond n centres; the components."""

    n: int
    centre: np.ndarray
    beyond: np.ndarray
    components: np.ndarray  # one column each, divided by the square root of its eigenvalue
    explained: np.ndarray

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Sum over the dimensions of (n * x - sum) ** 2; None where it is too large for a long."""
        near = vectors - self.centre
        largest = self.n * int(np.abs(near).max(initial=0)) + int(np.abs(self.beyond).max(initial=0))
        if largest**2 * vectors.shape[1] >= LONG:
            near = near.astype(object)
        total = ((near * self.n - self.beyond) ** 2).sum(1)
        return [int(x) if x < LONG else None for x in total]

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.centre) - self.beyond / self.n) @ self.components


def integers(column: str, scale: int) -> Column:
    """The vector in whole steps of 1 / ``scale``; null if it is null or holds a null, NaN or infinite entry."""
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(column, lambda c: F.floor(c.cast("double") * scale)))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("_x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _exact_squares(values: np.ndarray) -> list[int]:
    """Sum of squares of every column, exact whatever their size."""
    rows = (LONG - 1) // max(int(np.abs(values).max(initial=0)) ** 2, 1)
    if not rows:
        return [int(x) for x in (values.astype(object) ** 2).sum(0)]
    return [sum(column) for column in zip(*[(values[i : i + rows] ** 2).sum(0).tolist() for i in range(0, len(values), rows)])]


def _totals(fit: DataFrame, compute) -> dict[tuple[int, int], int]:
    """Exact totals by key (a, b), computed per batch and added by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], int] = {}
        for batch in batches:
            for key, value in compute(_matrix(batch)) if batch.num_rows else ():
                sums[key] = sums.get(key, 0) + value
        keys = [pa.array([k[i] for k in sums], pa.int32()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([*keys, pa.array([str(v) for v in sums.values()], pa.string())], ["a", "b", "total"])

    parts = fit.select("_x").mapInArrow(run, "a int, b int, total string").withColumn("total", F.col("total").cast("decimal(38,0)"))
    return {(r["a"], r["b"]): int(r["total"]) for r in parts.groupBy("a", "b").agg(F.sum("total").alias("total")).collect()}


def fit_whitening(fit: DataFrame, size: int, components: int) -> Whitening:
    """Learn from all rows of ``fit``, whose column _x holds ``size`` integers each."""

    def sums(x: np.ndarray) -> Iterator[tuple[tuple[int, int], int]]:
        yield (-1, -1), len(x)
        exact = x if int(np.abs(x).max(initial=0)) * len(x) < LONG else x.astype(object)
        yield from (((i, i), int(s)) for i, s in enumerate(exact.sum(0)))

    first = _totals(fit, sums)
    n = first[-1, -1]
    centre = [(2 * first[i, i] + n) // (2 * n) for i in range(size)]
    beyond = [first[i, i] - n * centre[i] for i in range(size)]

    def squares(x: np.ndarray) -> Iterator[tuple[tuple[int, int], int]]:
        near = x - np.array(centre)
        for a in range(size):
            yield (a, a), _exact_squares(near[:, a : a + 1])[0]
            yield from (((a, b), s) for b, s in enumerate(_exact_squares(near[:, a : a + 1] + near[:, a + 1 :]), a + 1))

    found = _totals(fit, squares)
    # n * n times the variances of every dimension and of every sum of two, about the exact mean.
    spread = {(a, b): n * s - (beyond[a] + (beyond[b] if a != b else 0)) ** 2 for (a, b), s in found.items()}
    covariance = np.zeros((size, size))
    for (a, b), s in spread.items():
        covariance[a, b] = covariance[b, a] = s / n**2 if a == b else (s - spread[a, a] - spread[b, b]) / (2 * n**2)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > size * np.finfo(float).eps * max(values[-1], 0)]
    return Whitening(n, np.array(centre), np.array(beyond), vectors[:, order] / np.sqrt(values[order]), values[order] / np.trace(covariance))


def _identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, measured on all of them."""
    count = len(model.explained)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, count + 1))
        for batch in batches:
            if batch.num_rows:
                white = np.column_stack([model.whitened(_matrix(batch)), np.ones(batch.num_rows)])
                total += white.T @ white
        cells = np.indices(total.shape).reshape(2, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(cells[0]), pa.array(cells[1]), pa.array(total.ravel())], ["a", "b", "total"])

    rows = fit.select("_x").mapInArrow(products, "a int, b int, total double").groupBy("a", "b").agg(F.sum("total").alias("total")).collect()
    total = np.zeros((count + 1, count + 1))
    for row in rows:
        total[row["a"], row["b"]] = row["total"] / model.n
    means = total[:count, count]
    return float(np.abs(total[:count, :count] - np.outer(means, means) - np.eye(count)).max())


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """Every vector's leading components, one row each: the columns of ``vectors`` but ``column``, and those below.

    Vectors that are null or hold a null, NaN or infinite entry are left out,
    and so are those whose length is not the most frequent one (ties: the
    longer).  Entries are rounded down to whole steps of 1 / ``scale``.  Equal
    vectors count once when fitting.  Added are component, from 1 by falling
    variance; n, the number of fitted vectors; deviation, the exact squared
    distance from the mean times n * n in steps (null if too large for a long);
    whitened, the component's value; explained, its share of all variance; and
    identity_error, the largest departure of the whitened covariance from the
    identity.  Components without variance are left out, so equal vectors give
    no rows.  Existing columns of the added names are replaced.
    """
    vectors = without(vectors, StructType.fromDDL(ADDED).names)
    own = [c for c in vectors.columns if c != column]
    known = vectors.select(F.struct(*own).alias("_own"), integers(column, scale).alias("_x")).where("_x is not null and size(_x) > 0")
    fit = stage(known.select("_x").distinct(), "whitening-fit")
    sizes = fit.groupBy(F.size("_x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = StructType([known.schema["_own"], *StructType.fromDDL(ADDED)])
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema).select("_own.*", *schema.names[1:])
    fit, known = (rows.where(F.size("_x") == sizes["size"]) for rows in (fit, known))
    model = fit_whitening(fit, sizes["size"], components)
    count = len(model.explained)
    error = _identity_error(fit, model) if count else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            x, rows = _matrix(batch), batch.num_rows
            each = np.repeat(np.arange(rows), count)
            columns = [
                batch.column("_own").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                pa.array(np.full(len(each), model.n)),
                pa.array(model.deviations(x), pa.int64()).take(pa.array(each)),
                pa.array(model.whitened(x).ravel()),
                pa.array(np.tile(model.explained, rows)),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return known.mapInArrow(project, schema).select("_own.*", *schema.names[1:])
