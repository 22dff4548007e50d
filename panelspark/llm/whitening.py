"""Whitened embeddings: uncorrelated components of variance one.

Vectors are rounded to an integer grid and each distinct grid vector counts
once, so piles of copies do not tilt the axes.  Spark sums the vectors exactly,
then the products of their deviations from the mean, partition by partition.
The covariance, a matrix sized by the vectors' length, is reduced to
tridiagonal form by Householder reflections.  Sturm counts and bisection give
its leading eigenvalues, and inverse iteration their eigenvectors, kept apart
within clusters of near eigenvalues.  The resulting projection travels to the
executors, which apply it to every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from panelspark.llm.stages import staged
from panelspark.sources.tables import read_table

COMPONENTS = 16
#: Grid steps per unit and the grid value of zero.
STEPS, ZERO = 64, 1_000_000
#: Entries of this size and above are off the grid.
GRID_END = 2.0 ** 31
#: Eigenvalues below this part of the largest one are rounding noise and have no component.
LEAST_EIGENVALUE = 1e-10
_OUTPUT = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
           "identity_error double")


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the Householder vectors that lead to it."""
    a, reflectors = matrix.astype(np.float64, copy=True), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.sqrt(v @ v)
        if length > 0:
            v[0] += np.copysign(length, v[0])
            v /= np.sqrt(v @ v)
            rest = a[k + 1:, k + 1:]
            p = 2 * (rest @ v)
            p -= (v @ p) * v
            rest -= np.outer(v, p) + np.outer(p, v)
            a[k + 1, k] -= 2 * v[0] * (v @ a[k + 1:, k])
        reflectors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues of the tridiagonal matrix lie below each value of ``at``."""
    tiny = np.finfo(float).tiny * max(1.0, (off * off).max(initial=0.0))
    pivot, below = np.ones_like(at), np.zeros(len(at), int)
    for d, e in zip(diagonal, np.concatenate([[0], off])):
        pivot = d - at - e * e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues in falling order, each bisected until no double lies between its bounds."""
    reach = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    rank = len(diagonal) - 1 - np.arange(count)
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) > rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) for ``values`` by inverse iteration.

    Vectors of eigenvalues close to each other are made orthogonal in every step."""
    full = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    scale = np.abs(full).sum(axis=1).max() or 1.0
    rng, found = np.random.default_rng(0), np.zeros((len(diagonal), len(values)))
    for i, value in enumerate(values):
        cluster = found[:, :i][:, np.abs(values[:i] - value) < 1e-3 * scale]
        shifted = full - (value + 4 * np.finfo(float).eps * scale) * np.eye(len(full))
        vector = rng.normal(size=len(full))
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector / np.sqrt(vector @ vector))
            for _ in range(2):
                vector -= cluster @ (cluster.T @ vector)
        found[:, i] = vector / np.sqrt(vector @ vector)
    return found


def principal_axes(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of ``covariance`` and their unit eigenvectors as columns."""
    diagonal, off, reflectors = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(count, len(diagonal)))
    axes = eigenvectors(diagonal, off, values)
    for k, v in reversed(list(enumerate(reflectors))):
        axes[k + 1:] -= 2 * np.outer(v, v @ axes[k + 1:])
    return values, axes


@dataclass
class Whitening:
    """Fit of all vectors of one length: their number, sums, projection and what each component explains."""
    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.projection

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Exact sums of ``(n x - S)^2``, null where they exceed 64 bits."""
        rough = ((self.n * vectors.astype(float) - self.sums) ** 2).sum(axis=1)
        exact = ((self.n * vectors - self.sums) ** 2).sum(axis=1)  # wraps around, so it is right wherever it fits
        return pa.array(exact, mask=rough > 9.2e18)


def on_grid(vectors: DataFrame) -> DataFrame:
    """``vec_id, x``: entries as whole grid steps.

    Vectors that are null or empty, or hold null, non-finite or off-grid entries, are left out."""
    entries = F.col("embedding").cast("array<double>")
    good = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < GRID_END))
    return vectors.where(entries.isNotNull() & (F.size(entries) > 0) & good).select(
        "vec_id", F.transform(entries, lambda c: F.floor(c * STEPS) + ZERO).alias("x"))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, row numbers and matrix of the vectors of each length in ``batch``."""
    vectors = batch.column("x")
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield length, rows, vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, length)


def _mean_products(fit: DataFrame, counts: dict[int, int], centred: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Per vector length, the mean outer product of the rows of ``centred(length, vectors)``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, _, vectors in _by_length(batch):
                rows = centred(length, vectors)
                sums[length] = sums.get(length, 0) + rows.T @ rows
        for length, total in sums.items():
            yield pa.RecordBatch.from_pydict({
                "length": pa.array([length] * len(total), pa.int32()), "row": pa.array(range(len(total)), pa.int32()),
                "cells": pa.array(total.tolist(), pa.list_(pa.float64()))})

    cells = (fit.select("x").mapInArrow(add, "length int, row int, cells array<double>")
             .select("length", "row", F.posexplode("cells").alias("column", "cell"))
             .groupBy("length", "row", "column").agg(F.sum("cell").alias("cell")).collect())
    found: dict[int, np.ndarray] = {}
    for length, row, column, cell in cells:
        size = 1 + max(row, column)
        if length not in found or len(found[length]) < size:
            grown = np.zeros((size, size))
            if length in found:
                grown[:len(found[length]), :len(found[length])] = found[length]
            found[length] = grown
        found[length][row, column] = cell / counts[length]
    return found


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """One :class:`Whitening` per length of the vectors ``x`` in ``fit``, which holds each distinct vector once."""
    sums: dict[int, dict[int, tuple[int, int]]] = {}
    entries = fit.select(F.size("x").alias("length"), F.posexplode("x").alias("at", "value"))
    for length, at, n, total in entries.groupBy("length", "at").agg(F.count("value"), F.sum("value")).collect():
        sums.setdefault(length, {})[at] = (n, total)
    counts = {length: found[0][0] for length, found in sums.items()}
    totals = {length: np.array([found[at][1] for at in range(length)], np.int64) for length, found in sums.items()}
    means = {length: totals[length] / counts[length] for length in sums}
    models = {}
    for length, covariance in _mean_products(fit, counts, lambda length, x: x - means[length]).items():
        values, axes = principal_axes(covariance, components)
        real = values > LEAST_EIGENVALUE * max(values[0], 0)
        models[length] = Whitening(counts[length], totals[length], axes[:, real] / np.sqrt(values[real]),
                                   values[real] / max(np.trace(covariance), np.finfo(float).tiny))
    for length, found in _mean_products(fit, counts, lambda length, x: models[length].whitened(x)).items():
        models[length].identity_error = float(np.abs(found - np.eye(len(found))).max())
    return models


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` per usable row and component.

    Only ``vec_id`` and ``embedding`` of ``vectors`` are read.  Rows that
    :func:`on_grid` leaves out have no result; repeated rows and null ids each
    have their own.  Components number from 1 by falling variance.  There are
    fewer than ``components`` where the distinct vectors vary in fewer
    directions, and none for a single vector.  Vectors of different lengths have
    nothing in common, so each length has a fit of its own.  ``deviation`` is
    null where it exceeds 64 bits."""
    grid = on_grid(vectors)
    models = fit_whitening(staged(grid.select("x").distinct(), "whitening-fit"), components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, x in _by_length(batch):
                model = models[length]
                found = model.whitened(x)
                each = np.repeat(np.arange(len(rows)), found.shape[1])
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id").take(pa.array(rows[each])),
                    "component": np.tile(np.arange(1, 1 + found.shape[1], dtype=np.int32), len(rows)),
                    "n": np.full(len(each), model.n, np.int64),
                    "deviation": model.deviations(x).take(pa.array(each)),
                    "whitened": found.ravel(),
                    "explained": np.tile(model.explained, len(rows)),
                    "identity_error": np.full(len(each), model.identity_error)})

    return grid.select(F.col("vec_id").cast("bigint").alias("vec_id"), "x").mapInArrow(project, _OUTPUT)


def whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened components of every row of ``embeddings``."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
