"""Whitened embeddings: principal components with a variance of one.

Components are stored as whole 256ths. The covariance of the distinct vectors
is summed up on the executors from centred values. Its Cholesky factor, taken
with the largest remaining variance first, has as many columns as the vectors
have independent directions. One-sided Jacobi rotations then make the factor's
columns orthogonal: their squared lengths are the eigenvalues and their
directions the components, small eigenvalues as exact as large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.sources.tables import saved

COMPONENTS = 4
SCALE = 256
ROWS = 2000

# A direction with less than this share of the largest variance is rounding noise.
NOISE = 1e-13


class Whitening(NamedTuple):
    """What is known of the vectors of one length: their sums and their components."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # one column for each component, over the root of its variance
    explained: np.ndarray
    error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.directions


def pivoted_cholesky(covariance: np.ndarray) -> np.ndarray:
    """A factor L with L L' = covariance, one column for each independent direction."""
    rest, columns = covariance.copy(), []
    floor = NOISE * covariance.diagonal().max(initial=0.0)
    while len(columns) < len(rest):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= floor:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
        columns.append(column)
    return np.stack(columns, axis=1) if columns else np.empty((len(rest), 0))


def jacobi_columns(factor: np.ndarray) -> np.ndarray:
    """The factor with its columns rotated until they are orthogonal, longest first.

    Every sweep rotates all pairs of columns, half of the columns against the
    other half at a time.
    """
    count = factor.shape[1]
    columns = np.pad(factor, ((0, 0), (0, count % 2)))
    ring, half = np.arange(columns.shape[1]), columns.shape[1] // 2
    while True:
        widest = 0.0
        for _ in range(max(len(ring) - 1, 0)):
            i, j = ring[:half], ring[half:][::-1]
            a, b = columns[:, i], columns[:, j]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            lengths = np.sqrt(aa * bb)
            turn = np.abs(ab) > 1e-15 * lengths
            widest = max(widest, float((np.abs(ab[turn]) / lengths[turn]).max(initial=0.0)))
            zeta = (bb - aa) / np.where(turn, 2 * ab, 1.0)
            tangent = np.where(turn, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            columns[:, i], columns[:, j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if widest < 1e-14:
            lengths = (columns * columns).sum(axis=0)
            return columns[:, np.argsort(-lengths, kind="stable")[:count]]


def _summed(fit: DataFrame, sizes: list[int], terms: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each vector length, the matrix that terms gives, summed over all vectors.

    terms turns a block of vectors, one in each row, into a matrix. Each task
    adds up its blocks; Spark adds up the tasks, row by row of the matrix.
    """
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for dims, _, x in _blocks(batch):
                totals[dims] = totals.get(dims, 0.0) + terms(dims, x)
        for dims, total in totals.items():
            rows, columns = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, dims)), pa.array(rows), pa.array(columns), pa.array(total.ravel())],
                                             ["dims", "row", "column", "value"])

    entries = fit.mapInArrow(added, "dims bigint, row bigint, column bigint, value double").groupBy("dims", "row", "column").agg(
        F.sum("value").alias("value")).collect()
    found = {}
    for dims in sizes:
        own = [e for e in entries if e["dims"] == dims]
        found[dims] = np.zeros((1 + max(e["row"] for e in own), 1 + max(e["column"] for e in own)))
        for e in own:
            found[dims][e["row"], e["column"]] = e["value"]
    return found


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The vectors of a batch by length: length, their row numbers and a matrix of whole numbers."""
    lengths = pc.list_value_length(batch["x"]).to_numpy(zero_copy_only=False)
    for dims in np.unique(lengths):
        rows = np.flatnonzero(lengths == dims)
        for at in range(0, len(rows), ROWS):
            part = rows[at:at + ROWS]
            yield int(dims), part, batch["x"].take(pa.array(part)).flatten().to_numpy(zero_copy_only=False).reshape(len(part), dims)


def _deviations(x: np.ndarray, fitted: Whitening) -> list[int | None]:
    """Squared distances of n * x from the sums, exact; null beyond the range of a long."""
    farthest = int(np.abs(x).max(initial=0)) * fitted.n + int(np.abs(fitted.sums).max(initial=0))
    exact = np.int64 if farthest ** 2 * x.shape[1] < 1 << 63 else object
    away = x.astype(exact) * fitted.n - fitted.sums.astype(exact)
    return [d if d < 1 << 63 else None for d in map(int, (away * away).sum(axis=1))]


def whiten(vectors: DataFrame) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error, a row for each vector and component.

    The COMPONENTS components with the largest variance are given, fewer where
    the vectors have fewer independent directions. n is the number of distinct
    vectors that they are fitted to, deviation the squared distance of n times
    the vector from the sum of those, in 256ths. whitened is the vector's value
    in the component, explained the component's share of all variance, and
    identity_error the largest entry by which the covariance of whitened values
    differs from the identity.

    Vectors that are null or hold null or non-finite components are left out.
    Vectors of different lengths are whitened apart. Repeated rows count once
    when fitting and are all returned; vectors without any variance have no
    components, and an empty table gives no rows. Other columns are ignored.
    """
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(embedding, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    scaled = vectors.where(embedding.isNotNull() & (F.size(embedding) > 0) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(embedding, lambda c: F.floor(SCALE * c)).alias("x"))
    fit = saved(scaled.select("x").distinct(), "distinct-vectors")
    sizes = {r["dims"]: r["n"] for r in fit.groupBy(F.size("x").alias("dims")).agg(F.count("*").alias("n")).collect()}
    sums = {dims: np.zeros(dims, dtype=np.int64) for dims in sizes}
    for r in fit.select(F.size("x").alias("dims"), F.posexplode("x")).groupBy("dims", "pos").agg(F.sum("col").alias("sum")).collect():
        sums[r["dims"]][r["pos"]] = r["sum"]

    def centred_products(dims: int, x: np.ndarray) -> np.ndarray:
        away = x - sums[dims] / sizes[dims]
        return away.T @ away

    fitted = {}
    for dims, scatter in _summed(fit, list(sizes), centred_products).items():
        covariance = scatter / sizes[dims]
        rotated = jacobi_columns(pivoted_cholesky(covariance))[:, :COMPONENTS]
        variances = (rotated * rotated).sum(axis=0)
        fitted[dims] = Whitening(sizes[dims], sums[dims], rotated / variances, variances / max(covariance.trace(), 1e-300))

    def whitened_products(dims: int, x: np.ndarray) -> np.ndarray:
        values = fitted[dims].apply(x)
        return values.T @ values

    varied = [dims for dims, f in fitted.items() if f.directions.shape[1]]
    for dims, scatter in _summed(fit.where(F.size("x").isin(varied)), varied, whitened_products).items():
        error = float(np.abs(scatter / sizes[dims] - np.eye(len(scatter))).max())
        fitted[dims] = fitted[dims]._replace(error=error)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, rows, x in _blocks(batch):
                of = fitted[dims]
                values = of.apply(x)
                count = values.shape[1]
                ids = batch["vec_id"].take(pa.array(np.repeat(rows, count)))
                deviations = pa.array(_deviations(x, of), pa.int64()).take(pa.array(np.repeat(np.arange(len(rows)), count)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))), pa.array(np.full(values.size, of.n)), deviations,
                     pa.array(values.ravel()), pa.array(np.tile(of.explained, len(rows))), pa.array(np.full(values.size, of.error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return scaled.mapInArrow(projected, "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
                                        "identity_error double")
