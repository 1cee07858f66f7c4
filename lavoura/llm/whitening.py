"""Whitening of embeddings: principal components of whole-number vectors, and the vectors in units of these components.

Vectors stay distributed. The driver sees sums over all vectors only: one number for each dimension, then one for each
pair of dimensions. Both grow with the length of a vector, not with the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Entries become floor(GRID * entry) + OFFSET.
GRID, OFFSET = 64, 1_000_000
#: Entries beyond this size count as not finite; sums of others fit 64 bits.
LARGEST = 2.0**40


@dataclass
class Components:
    """Principal components of n vectors with the sums per dimension: axes has one unit vector a row, variances fall."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def pivoted_cholesky(matrix: np.ndarray, least: float = 1e-13) -> tuple[np.ndarray, np.ndarray]:
    """(L, order) with matrix[order][:, order] = L @ L.T, L lower trapezoidal with one column for each rank.

    The largest remaining diagonal entry is the next pivot. It stops where that is below least times the entry's first value, so
    dimensions that others determine add no column.
    """
    rest, order = np.array(matrix, float), np.arange(len(matrix))
    first, columns = rest.diagonal().copy(), []
    for k in range(len(rest)):
        own = rest.diagonal()[k:]
        p = k + int(np.argmax(np.where(own > least * first[k:], own, 0)))
        if not rest[p, p] > least * first[p]:
            break
        for x in (rest, rest.T, *(c[:, None] for c in columns)):
            x[[k, p]] = x[[p, k]]
        first[[k, p]], order[[k, p]] = first[[p, k]], order[[p, k]]
        column = np.zeros(len(rest))
        column[k:] = rest[k:, k] / np.sqrt(rest[k, k])
        rest[k:, k:] -= np.outer(column[k:], column[k:])
        columns.append(column)
    return np.array(columns).reshape(-1, len(rest)).T, order


def one_sided_jacobi(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor times a rotation that makes its columns orthogonal.

    Each sweep turns every pair of columns once; disjoint pairs turn together. It ends when no pair's cosine exceeds the rounding of doubles.
    """
    turned = np.array(factor, float)
    n = turned.shape[1]
    ring = np.arange(n + n % 2)
    for _ in range(sweeps if n > 1 else 0):
        worst = 0.0
        for _ in range(len(ring) - 1):
            a, b = ring[: len(ring) // 2], ring[: len(ring) // 2 - 1 : -1]
            a, b = a[inside := (a < n) & (b < n)], b[inside]
            x, y = turned[:, a], turned[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            cosine = np.abs(xy) / np.sqrt(xx * yy)
            worst = max(worst, cosine.max())
            xy = np.where(cosine > 0, xy, 1)
            slope = (yy - xx) / (2 * xy)
            tangent = np.where(cosine > 0, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            c = 1 / np.hypot(1, tangent)
            turned[:, a], turned[:, b] = c * (x - tangent * y), c * (tangent * x + y)
            ring = np.concatenate([ring[:1], np.roll(ring[1:], 1)])
        if worst < 1e-15 * max(8, n):
            break
    return turned


def principal_components(scatter: np.ndarray, n: int, sums: np.ndarray) -> Components:
    """Components of a scatter matrix of n vectors: the norms of the rotated Cholesky columns are the roots of the eigenvalues."""
    factor, order = pivoted_cholesky(scatter / n)
    turned = one_sided_jacobi(factor)
    norms = np.sqrt((turned * turned).sum(0))
    by_size = np.argsort(-norms, kind="stable")
    axes = np.empty((len(norms), len(scatter)))
    axes[:, order] = (turned / norms).T[by_size]
    return Components(n, sums, axes, norms[by_size] ** 2, float(scatter.trace() / n))


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, x) with each vector as whole numbers; vectors that are null, empty, or hold null or non-finite entries are left out."""
    entry = lambda v: v.cast("double")
    fine = F.forall(vector_col, lambda v: F.coalesce(F.abs(entry(v)) <= LARGEST, F.lit(False)))  # NaN is larger than any number
    whole = F.transform(vector_col, lambda v: F.floor(entry(v) * GRID).cast("long") + OFFSET)
    return rows.where(fine & (F.size(vector_col) > 0)).select(F.col(id_col).alias("id"), whole.alias("x"))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _sum_by_place(rows: DataFrame, function, n: int) -> np.ndarray:
    """The sum of the n x n matrices that function(x) gives for blocks x of vectors. Each task sends one matrix."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n, n))
        for batch in batches:
            if batch.num_rows:
                total += function(_matrix(batch.column(0)))
        yield pa.RecordBatch.from_pydict({"i": np.arange(n, dtype=np.int32), "v": pa.FixedSizeListArray.from_arrays(total.ravel(), n).cast(pa.list_(pa.float64()))})

    parts = rows.select("x").mapInArrow(partial, "i int, v array<double>")
    summed = parts.select("i", F.posexplode("v").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    total = np.zeros((n, n))
    total[summed["i"], summed["j"]] = summed["v"]
    return total


def fit_components(vectors: DataFrame) -> Components:
    """Principal components of all vectors (x). The covariance has the divisor n.

    Vectors are centred at the whole number next to their mean, so products are exact; what is left of the mean, at most half a unit, is
    taken out of the sums afterwards.
    """
    size = vectors.agg(F.count("*"), F.max(F.size("x"))).first()
    n, width = size[0], size[1] or 0
    if not n:
        return Components(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = vectors.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("s")).collect()
    sums = np.array([int(r.s) for r in sorted(sums, key=lambda r: r.i)], np.int64)
    middle = (2 * sums + n) // (2 * n)
    left = (sums - n * middle) / n
    scatter = _sum_by_place(vectors, lambda x: (d := (x - middle).astype(float)).T @ d, width) - n * np.outer(left, left)
    return principal_components((scatter + scatter.T) / 2, n, sums)


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 32) -> DataFrame:
    """One row for each vector and each of its first components, `most` at most: (id, component, n, deviation, whitened, explained, identity_error).

    whitened is the centred vector's share of the component in units of its standard deviation; explained is the component's part of the
    whole variance. deviation is the exact sum over dimensions of (n * x - sum of x) ** 2, or null if it passes 64 bits. identity_error is the largest
    entry of the difference between the covariance of all whitened values and the identity, measured on these values.

    Vectors that are null, empty, or hold null, non-finite or entries beyond LARGEST give no rows, and so do those of another
    length than most vectors have (the longest of these, if several are as frequent). Directions without variance are no components: if all vectors are equal, or there are
    none, there are no rows. Repeated rows all count. Other columns are ignored.
    """
    held = materialize(whole_vectors(rows, id_col, vector_col))
    length = held.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    vectors = held.where(F.size("x") == (length["size"] if length else 0))
    found = fit_components(vectors)
    k = min(most, len(found.variances))
    mean, sums, n = found.sums / max(1, found.n), found.sums, found.n
    weights = (found.axes[:k] / np.sqrt(found.variances[:k, None])).T

    def project(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n @ weights  # whole numbers up to the division

    error = float(np.abs(_sum_by_place(vectors, lambda x: (w := project(x)).T @ w, k) / n - np.eye(k)).max()) if k else 0.0
    explained = found.variances[:k] / found.total_variance if k else np.zeros(0)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows if k else 0, 2000):
                part = batch.slice(start, 2000)
                x = _matrix(part.column("x"))
                apart = n * x - sums
                fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 - 2.0**12
                deviation = pa.array((apart * apart).sum(1), mask=~fits)
                each = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id").take(pa.array(each)), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), "n": np.full(len(each), n),
                    "deviation": deviation.take(pa.array(each)), "whitened": project(x).ravel(), "explained": np.tile(explained, len(x)), "identity_error": np.full(len(each), error),
                })

    kind = held.schema["id"].dataType.simpleString()
    out = vectors.mapInArrow(spread, f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    return out.withColumnRenamed("id", id_col)
