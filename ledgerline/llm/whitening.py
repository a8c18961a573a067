"""Embedding whitening with eigenvectors refined from single precision.

The covariance of all distinct vectors is summed in Spark from whole numbers. Its eigenvectors are first computed in
32-bit precision, then corrected by the matrix-multiplication iteration of Ogita and Aishima (2018) in the widest
floating-point type at hand. Eigenvectors of nearly equal eigenvalues cannot be told apart by that iteration; their
subspace is solved as a small problem of its own, with the common part of the eigenvalues subtracted first
(Ogita and Aishima, 2019).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.vectors import component_sums, matrix, summed
from ledgerline.session import cut_lineage

WIDE = np.longdouble
MOST_STEPS = 30


def refined_eigenvectors(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    scale = np.abs(symmetric).max() or 1
    a = np.asarray(symmetric, WIDE) / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(WIDE)
    one, error = np.eye(len(a), dtype=WIDE), np.inf
    for _ in range(MOST_STEPS):
        skew, product = one - x.T @ x, x.T @ a @ x
        product = (product + product.T) / 2
        values = np.diag(product) / (1 - np.diag(skew))
        before, error = error, 2 * (_size(product - np.diag(values)) + _size(a) * _size(skew))
        if error > before / 2:
            break
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= error
        # One part restores unit length and right angles, the other turns each pair of axes against each other.
        turn = (product + (values[None, :] + values[:, None]) / 2 * skew) / np.where(near, 1, gaps)
        x = x + x @ (skew / 2 + np.where(near, 0, turn))
        _solve_clusters(a, x, values, error)
    x = x / np.sqrt((x * x).sum(0))
    values = (x * (a @ x)).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def _size(matrix: np.ndarray) -> float:
    """The Frobenius norm, an upper bound of the spectral norm."""
    return float(np.sqrt((matrix * matrix).sum()))


def _solve_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, bound: float) -> None:
    """Turn the columns of ``x`` within each run of eigenvalues that lie no farther than ``bound`` apart."""
    order = np.argsort(values, kind="stable")
    for run in np.split(order, np.flatnonzero(np.diff(values[order]) > bound) + 1):
        if len(run) > 1:
            basis = x[:, run]
            inner = basis.T @ (a @ basis) - values[run].mean() * (basis.T @ basis)
            size = np.abs(inner).max()
            if size:
                x[:, run] = basis @ np.linalg.eigh(((inner + inner.T) / (2 * size)).astype(float))[1].astype(WIDE)


@dataclass
class Whitening:
    """Mean and leading components fitted on ``count`` distinct vectors with per-dimension ``sums``."""
    count: int
    sums: list[int]
    projection: np.ndarray
    explained: list[float]
    identity_error: float


def _totals(vectors: DataFrame, size: int, centre: np.ndarray) -> np.ndarray:
    """Sum of the products of all pairs of components of ``x - centre``, with a constant 1 as last component."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            points = (matrix(batch.column(0), size) - centre).astype(float)
            points = np.hstack([points, np.ones((len(points), 1))])
            # Products of whole numbers: exact up to 2**53, in whatever order they are added.
            total += points.T @ points
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["products"])

    rows = summed(vectors.select("x").mapInArrow(run, "products array<double>"), [], "products").collect()
    total = np.zeros((size + 1) ** 2)
    for row in rows:
        total[row["pos"]] = row["total"]
    return total.reshape(size + 1, size + 1)


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening:
    """Fit on each distinct vector of ``(vec_id, x)`` once. An empty table gives no components.

    Only vectors of the most frequent length count (the longer one if two are as frequent). Components without
    variance have a zero projection.
    """
    distinct = cut_lineage(vectors.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None or not lengths["size"]:
        return Whitening(0, [], np.zeros((0, 0)), [], 0.0)
    size = lengths["size"]
    distinct = distinct.where(F.size("x") == size)
    *sums, count = component_sums(distinct, size)
    centre = np.array([round(total / count) for total in sums], np.int64)
    products = _totals(distinct, size, centre).astype(WIDE) / count
    # What rounding the centre to whole numbers left over.
    rest = products[size, :size]
    covariance = products[:size, :size] - np.outer(rest, rest)
    values, axes = refined_eigenvectors(covariance)
    values, axes, trace = values[:components], axes[:, :components], np.trace(covariance)
    varied = values > trace * 1e-15
    projection = np.where(varied, axes / np.sqrt(np.where(varied, values, 1)), 0).astype(float)
    whitened = projection.T.astype(WIDE) @ covariance @ projection
    error = np.abs(whitened - np.diag(varied.astype(float))).max()
    return Whitening(count, sums, projection, [float(v / trace) if trace else 0.0 for v in values], float(error))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``
    and ``identity_error``.

    ``deviation`` is the exact sum over dimensions of ``(n * x - sum)**2``, as decimal(38,0). ``whitened`` is null for
    a component without variance. Vectors of another length than those fitted have no rows.
    """
    size, count = fitted.projection.shape
    sums = np.array(fitted.sums, np.int64)
    mean = (sums.astype(WIDE) / fitted.count).astype(float)
    varied = fitted.projection.any(0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column(1), size)
            row = np.repeat(np.arange(len(points)), count)
            values = (points - mean) @ fitted.projection
            columns = [batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(points))),
                       pa.array((points ** 2).sum(1)[row]), pa.array((points @ sums)[row]),
                       pa.array(values.ravel(), mask=~np.tile(varied, len(points)))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "squares", "products", "whitened"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    rows = vectors.where(F.size("x") == size).select("vec_id", "x").mapInArrow(
        run, f"vec_id {id_type}, component int, squares long, products long, whitened double")

    def exact(number: int):
        return F.lit(Decimal(number)).cast("decimal(38,0)")
    deviation = (exact(fitted.count ** 2) * F.col("squares") - exact(2 * fitted.count) * F.col("products")
                 + exact(sum(total ** 2 for total in fitted.sums)))
    explained = F.element_at(F.array(*map(F.lit, fitted.explained)).cast("array<double>"), F.col("component"))
    return rows.select("vec_id", "component", F.lit(fitted.count).cast("long").alias("n"), deviation.alias("deviation"), "whitened",
                       explained.alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
