"""Bootstrap of panel fits by redrawing whole entities.

In every replicate an entity enters as often as a Poisson draw with mean one
says.  A fit needs only sums over entities, so one pass over the sample weighs
each entity's cross products for all replicates at once, and every replicate is
then fitted from its own sums on the executors.  Draws depend on the seed and
the entity's name alone, not on how rows are stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.models.estimators import random_fit, within_fit
from panelspark.models.moments import PanelMoments

REPLICATES = 2_000
_ESTIMATES = "replicate int, model string, term string, estimate double"


def draws(entity: str | None, replicates: int, seed: int) -> np.ndarray:
    """How often ``entity`` enters each replicate."""
    digest = hashlib.sha256(f"{seed}:{entity}".encode()).digest()
    return np.random.default_rng(np.frombuffer(digest, np.uint32)).poisson(1.0, replicates)


def entity_rows(sample: DataFrame, entity: str, response: str, terms: Sequence[str]) -> DataFrame:
    """``entity, rows``: all rows of an entity as arrays of regressors and response, one per period."""
    cells = F.array(*[F.col(c).cast("double") for c in [*terms, response]])
    return sample.groupBy(F.col(entity).alias("entity")).agg(F.array_sort(F.collect_list(cells)).alias("rows"))


def fits(m: PanelMoments) -> list[tuple[str, str, float]]:
    """``model, term, estimate`` of the within and the random-effects fit, each only where it is unique."""
    found = []
    within = within_fit(m)
    if len(within.terms) == m.k and within.df_resid > 0:
        found += [("within", t, float(b)) for t, b in zip(within.terms, within.estimate)]
        try:
            random = random_fit(m, within)
        except (np.linalg.LinAlgError, ZeroDivisionError, ValueError):
            return found
        if random.df_resid > 0 and np.isfinite(random.estimate).all():
            found += [("random", t, float(b)) for t, b in zip(random.terms, random.estimate)]
    return found


def replicate_estimates(sample: DataFrame, entity: str, response: str, terms: Sequence[str],
                        replicates: int = REPLICATES, seed: int = 1) -> DataFrame:
    """``replicate, model, term, estimate`` for every replicate with a unique fit."""
    k, terms = len(terms), list(terms)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for name, rows in zip(batch["entity"], batch["rows"]):
                x = np.stack(rows)
                mean = x.mean(axis=0)
                means = np.concatenate([[1.0], mean])
                cells = np.concatenate([[1.0], ((x - mean).T @ (x - mean)).ravel(), len(x) * np.outer(means, means).ravel()])
                if len(x) not in sums:
                    sums[len(x)] = np.zeros((replicates, len(cells)))
                sums[len(x)] += np.outer(draws(name, replicates, seed), cells)
        for size, table in sums.items():
            yield pd.DataFrame({"replicate": np.arange(replicates), "size": size, "sums": list(table)})

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        within, between, rows = np.zeros((k + 1, k + 1)), {}, {}
        for size, tables in group.groupby("size"):
            total = np.sum(tables["sums"].tolist(), axis=0)
            if total[0] > 0:
                rows[int(size)] = int(total[0]) * int(size)
                within += total[1:1 + (k + 1) ** 2].reshape(k + 1, k + 1)
                between[int(size)] = total[1 + (k + 1) ** 2:].reshape(k + 2, k + 2)
        entities = sum(n // size for size, n in rows.items())
        found = fits(PanelMoments(terms, response, sum(rows.values()), entities, within, between, rows)) if rows else []
        return pd.DataFrame([(int(group["replicate"].iloc[0]), *f) for f in found], columns=["replicate", "model", "term", "estimate"])

    weighed = entity_rows(sample, entity, response, terms).mapInPandas(weigh, "replicate int, size int, sums array<double>")
    return weighed.groupBy("replicate").applyInPandas(fit, _ESTIMATES)


def intervals(estimates: DataFrame, low: float = 0.025, high: float = 0.975) -> DataFrame:
    """``model, term, num_replicates, std_error, ci_low, ci_high`` over the replicates."""
    value = F.col("estimate")
    return estimates.groupBy("model", "term").agg(
        F.count(value).alias("num_replicates"), F.stddev_samp(value).alias("std_error"),
        F.percentile(value, F.lit(low)).alias("ci_low"), F.percentile(value, F.lit(high)).alias("ci_high"))
