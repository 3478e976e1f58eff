"""Principal components of vectors, scaled to unit variance.

Vectors are put on an integer grid first. Equal vectors are then recognised as
such, sums are exact, and the fitted model does not depend on how the rows are
spread. The covariance is summed by Spark; only its entries reach the driver.

Its eigenvectors start as a single-precision solution, which Ogita and Aishima's
iteration corrects with matrix products in extended precision. Eigenvalues that
lie too close to be told apart are solved for among themselves, on the shifted
small matrix of their common subspace, before the iteration goes on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.session import job_folder

EXACT = pa.decimal128(38, 0)
RESULT = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
RANK_TOLERANCE = 1e-12


def on_grid(vector: Column, steps: int = 256) -> Column:
    """Every entry as the number of whole steps of 1/``steps`` below it; null for
    a vector that is null or empty or holds a null, NaN or infinite entry."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long")))


def refine_eigenvectors(a: np.ndarray, x: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the symmetric matrix ``a``, falling, and its eigenvectors as
    columns, from an approximation ``x``, in the precision of ``a``."""
    one, size = np.eye(len(a), dtype=a.dtype), np.linalg.norm(a.astype(float))
    best = (np.inf, None, None)
    for _ in range(rounds):
        x = x[:, np.argsort(-np.einsum("ij,ij->j", x, a @ x), kind="stable")]
        overlap, product = one - x.T @ x, x.T @ a @ x
        values = np.diag(product) / (1 - np.diag(overlap))
        rest = np.linalg.norm((product - np.diag(values)).astype(float))
        near = 2 * (rest + size * np.linalg.norm(overlap.astype(float)))
        if near < best[0]:
            best = (near, values, x)
        if near < len(a) * np.finfo(a.dtype).eps * size:  # nothing but rounding is left
            break
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        step = np.where(apart, (product + values[None, :] * overlap) / np.where(apart, gaps, 1), overlap / 2)
        x = x + x @ step
        for cluster in np.split(np.arange(len(a)), np.flatnonzero(np.diag(apart, 1)) + 1):
            if len(cluster) > 1:
                own = x[:, cluster]
                shifted = own.T @ (a @ own - values[cluster].mean() * own)
                turn = np.linalg.eigh(((shifted + shifted.T) / 2).astype(float))[1][:, ::-1]
                x[:, cluster] = own @ turn.astype(a.dtype)
    return best[1:]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, both in
    double precision."""
    scale = np.abs(a).max()
    if not scale:
        return np.zeros(len(a)), np.eye(len(a))
    rough = np.linalg.eigh((a / scale).astype(np.float32))[1]
    values, x = refine_eigenvectors((a / scale).astype(np.longdouble), rough.astype(np.longdouble))
    x = x / np.sqrt((x * x).sum(axis=0))
    return (values * scale).astype(float), x.astype(float)


@dataclass(frozen=True)
class Whitening:
    """``n`` different vectors with the exact sums ``total``; an axis per component."""

    n: int
    total: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exact; as Python integers where
        64 bits may not hold the squares."""
        largest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.total))
        kind = np.int64 if len(self.total) * largest**2 < 2**63 else object
        return x.astype(kind) * self.n - np.array(self.total, kind)

    def scores(self, deviations: np.ndarray) -> np.ndarray:
        """Every vector on every component, in standard deviations."""
        return deviations.astype(float) / self.n @ self.axes / np.sqrt(self.variances)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _decimals(values: np.ndarray) -> pa.Array:
    if values.dtype == object:
        return pa.array([Decimal(int(v)) for v in values], EXACT)
    return pa.array(values.astype(np.int64), pa.int64()).cast(EXACT)


def _summed(vectors: DataFrame, measure, width: int, kind: str) -> list:
    """``measure`` turns a matrix of vectors into ``width`` figures; their sums over all rows."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            figures = measure(_matrix(batch.column(0)))
            values = _decimals(figures) if kind != "double" else pa.array(figures)
            yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), values], ["cell", "value"])

    sums = vectors.mapInArrow(parts, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return [r["value"] for r in sorted(sums, key=lambda r: r["cell"])]


def _products(y: np.ndarray) -> np.ndarray:
    """Sums of the entries and of their products, exact."""
    largest = int(np.abs(y).max(initial=0))
    if len(y) * largest**2 < 2**53:
        exact = y.astype(float)
        return np.concatenate([exact.sum(axis=0), (exact.T @ exact).ravel()])
    exact = y.astype(object)
    return np.concatenate([exact.sum(axis=0), (exact.T @ exact).ravel()])


def fit_whitening(different: DataFrame, components: int = 4) -> Whitening | None:
    """Fit on a single column of grid vectors without repeats.

    Components without variance are left out. No vectors give None; vectors of
    different lengths raise ValueError.
    """
    lengths = different.groupBy(F.size(different.columns[0]).alias("size")).count().limit(2).collect()
    if not lengths:
        return None
    if len(lengths) > 1:
        raise ValueError("the vectors differ in length")
    width, n = lengths[0]["size"], lengths[0]["count"]
    total = [int(v) for v in _summed(different, lambda x: x.astype(object).sum(axis=0), width, "decimal(38,0)")]
    centre = np.array([round(t / n) for t in total], np.int64)
    sums = [int(v) for v in _summed(different, lambda x: _products(x - centre), width * (width + 1), "decimal(38,0)")]
    first, second = sums[:width], sums[width:]
    exact = [n * second[i * width + j] - first[i] * first[j] for i in range(width) for j in range(width)]
    high = np.array([float(v) for v in exact])
    low = np.array([float(v - int(h)) for v, h in zip(exact, high, strict=True)])
    covariance = (high.astype(np.longdouble) + low).reshape(width, width) / np.longdouble(n) / np.longdouble(n)
    variances, axes = eigenvectors(covariance)
    kept = min(components, int((variances > variances[0] * RANK_TOLERANCE).sum()))
    return Whitening(n, total, axes[:, :kept], variances[:kept], variances[:kept] / float(np.trace(covariance)))


def identity_error(different: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: its
    largest absolute difference in one entry."""
    k = len(model.variances)
    if not k:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        z = model.scores(model.deviations(x))
        return np.concatenate([z.sum(axis=0), (z.T @ z).ravel()])

    sums = np.array(_summed(different, moments, k * (k + 1), "double")) / model.n
    return float(np.abs(sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = 4, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each usable vector on the largest ``components`` principal components.

    One row per vector and component, so repeated rows stay repeated; repeats
    count once in the fit. Unusable vectors (see ``on_grid``) are left out, as
    are components without variance, so equal vectors alone give no rows.
    Other columns are neither read nor returned. ``deviation`` is the squared
    distance from the mean in units of 1/n, exact.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), on_grid(F.col(vector_column)).alias("x")).where("x IS NOT NULL")
    path = job_folder(spark, "different-vectors", fresh=True)
    rows.select("x").distinct().write.parquet(path)
    different = spark.read.parquet(path)
    model = fit_whitening(different, components)
    if model is None:
        return spark.createDataFrame([], RESULT)
    error, k = identity_error(different, model), len(model.variances)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            deviations = model.deviations(_matrix(batch.column(1)))
            row = np.repeat(np.arange(batch.num_rows), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                    pa.array(np.full(len(row), model.n)),
                    _decimals((deviations * deviations).sum(axis=1)).take(pa.array(row)),
                    pa.array(model.scores(deviations).ravel()),
                    pa.array(np.tile(model.explained, batch.num_rows)),
                    pa.array(np.full(len(row), error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(score, RESULT)
