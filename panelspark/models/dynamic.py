"""Regression on last year's response, with earlier years as instruments.

With entity effects, the lagged response is correlated with the error.  One-step
difference GMM takes changes between neighbouring years, which removes the
effects, and instruments the lagged change with the response of all earlier
years.  Each entity's years meet once; what is summed over entities are matrices
sized by the number of instruments.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import ensure_checkpoint_dir


@dataclass
class DynamicFit:
    terms: list[str]
    estimate: np.ndarray
    cov: np.ndarray

    def rows(self) -> list[tuple]:
        """Term, estimate, standard error, z value and its two-sided normal p-value."""
        out = []
        for term, estimate, variance in zip(self.terms, self.estimate, np.diag(self.cov)):
            error = math.sqrt(max(variance, 0.0))
            z = float(estimate) / error if error > 0 else None
            out.append((term, float(estimate), error, z, None if z is None else math.erfc(abs(z) / math.sqrt(2))))
        return out


def entity_years(sample: DataFrame, entity: str, period: str, response: str, terms: Sequence[str]) -> DataFrame:
    """``years, cells`` per entity in period order; entities that repeat a period are left out."""
    cells = F.array(*[F.col(c).cast("double") for c in [response, *terms]])
    held = sample.groupBy(entity).agg(F.array_sort(F.collect_list(F.struct(F.col(period).alias("year"), cells.alias("cells")))).alias("held"),
                                      F.count_distinct(period).alias("periods"))
    return held.where(F.size("held") == F.col("periods")).select(F.col("held.year").alias("years"), F.col("held.cells").alias("cells"))


def equations(years: np.ndarray, cells: np.ndarray, columns: dict[tuple[int, int], int]) -> tuple[np.ndarray, ...]:
    """Years ``t``, response changes, regressor changes and instruments of one entity.

    There is one equation per year whose two preceding years are present as well."""
    at = {int(y): i for i, y in enumerate(years)}
    t = np.array([y for y in at if y - 1 in at and y - 2 in at], int)
    now, before, earlier = (cells[np.array([at[y - back] for y in t], int)] for back in (0, 1, 2))
    change = now - before
    x = np.column_stack([before[:, 0] - earlier[:, 0], change[:, 1:]])
    z = np.zeros((len(t), len(columns) + change.shape[1] - 1))
    for row, year in enumerate(t.tolist()):
        for s, i in at.items():
            if s <= year - 2:
                z[row, columns[year, s]] = cells[i, 0]
    z[:, len(columns):] = change[:, 1:]
    return t, change[:, 0], x, z


def _summed(entities: DataFrame, per_entity: Callable[[np.ndarray, np.ndarray], np.ndarray], length: int) -> np.ndarray:
    """Sum over entities of an array of ``length`` numbers; each task sends one array."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(length)
        for batch in batches:
            for years, cells in zip(batch["years"], batch["cells"]):
                total += per_entity(np.asarray(years), np.stack(cells))
        yield pd.DataFrame({"sums": [total]})

    sums = entities.mapInPandas(add, "sums array<double>").select(F.posexplode("sums").alias("at", "value"))
    found = np.zeros(length)
    for at, value in sums.groupBy("at").agg(F.sum("value")).collect():
        found[at] = value
    return found


def difference_gmm(sample: DataFrame, entity: str, period: str, response: str, terms: Sequence[str]) -> DynamicFit:
    """One-step estimates with standard errors robust to correlation within entities.

    ``sample`` holds complete rows.  The first term is the response's own lag.
    Instruments that depend on each other count once.  Without any entity with
    three years in a row there are no terms."""
    ensure_checkpoint_dir(sample.sparkSession)
    entities = entity_years(sample, entity, period, response, terms).checkpoint(eager=True)
    present = lambda back: F.array_contains("years", F.col("t") - back)
    pairs = (entities.select("years", F.explode("years").alias("t")).where(present(1) & present(2))
             .select("t", F.explode("years").alias("s")).where("s <= t - 2").distinct().collect())
    columns = {(t, s): i for i, (t, s) in enumerate(sorted(map(tuple, pairs)))}
    if not columns:
        return DynamicFit([], np.zeros(0), np.zeros((0, 0)))
    n, k = len(columns) + len(terms), 1 + len(terms)

    def first(years: np.ndarray, cells: np.ndarray) -> np.ndarray:
        t, y, x, z = equations(years, cells, columns)
        gap = np.abs(t[:, None] - t[None, :])
        h = np.where(gap == 0, 2.0, np.where(gap == 1, -1.0, 0.0))
        return np.concatenate([(z.T @ h @ z).ravel(), (z.T @ x).ravel(), z.T @ y])

    sums = _summed(entities, first, n * n + n * k + n)
    middle, g, zy = sums[:n * n].reshape(n, n), sums[n * n:n * n + n * k].reshape(n, k), sums[n * n + n * k:]
    w = np.linalg.pinv(middle, hermitian=True)
    b = np.linalg.pinv(g.T @ w @ g, hermitian=True)
    estimate = b @ g.T @ w @ zy

    def second(years: np.ndarray, cells: np.ndarray) -> np.ndarray:
        _, y, x, z = equations(years, cells, columns)
        score = z.T @ (y - x @ estimate)
        return np.outer(score, score).ravel()

    s = _summed(entities, second, n * n).reshape(n, n)
    return DynamicFit([f"{response}_lag1", *terms], estimate, b @ g.T @ w @ s @ w @ g @ b)
