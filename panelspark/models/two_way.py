"""Least squares with a free level for every member of two large sets.

With millions of suppliers and buyers, a column per level is out of the
question.  The levels are removed from response and regressors instead, and the
slopes are fitted on what is left.  One set's levels follow from the other's as
means, so only the second set's are solved for, by conjugate gradients: a round
sends its current values along all links to the first set and back, as two joins
with sums.  All columns are solved at once, and the smallest name met on the way
tells which members are linked at all.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.models.estimators import Fit, independent_columns
from panelspark.session import ensure_checkpoint_dir

#: Relative size of what is left of the levels when the search ends; slopes are off by its square.
TOLERANCE = 1e-7
#: Relative size below which what is left of a column is rounding error, as for one that the first set explains in full.
ROUNDING = 1e-12


def _key(c: Column) -> Column:
    """Names as join keys in which null is a member of its own."""
    return F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit(""))


def _levels(rows: DataFrame, columns: list[str], rounding: np.ndarray) -> tuple[DataFrame, int]:
    """Levels ``x_<column>`` per member ``b`` of the second set, and how many groups the links form.

    ``rows`` holds ``a, b`` and the ``columns``; sums of squares up to ``rounding`` count as 0."""
    links = rows.groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("n")).checkpoint(eager=True)

    def there_and_back(values: DataFrame, names: Sequence[str]) -> DataFrame:
        """Per ``b``, link-weighted sums over ``a`` of the means of ``names`` there."""
        mean = [(F.sum(F.col("n") * F.col(c)) / F.sum("n")).alias(c) for c in names]
        there = links.join(values, "b").groupBy("a").agg(*mean, F.min("label").alias("label"))
        back = [F.sum(F.col("n") * F.col(c)).alias(f"q_{c}") for c in names]
        return links.join(there, "a").groupBy("b").agg(*back, F.min("label").alias("met"))

    # what each level has to explain: sums per b, less what the means of a explain already
    means = rows.groupBy("a").agg(*[F.avg(c).alias(c) for c in columns])
    explained = links.join(means, "a").groupBy("b").agg(*[F.sum(F.col("n") * F.col(c)).alias(f"_{c}") for c in columns])
    sums = rows.groupBy("b").agg(F.count(F.lit(1)).cast("double").alias("size"), *[F.sum(c).alias(c) for c in columns])
    left = [(F.col(c) - F.col(f"_{c}")).alias(f"r_{c}") for c in columns]
    state = sums.join(explained, "b").select("b", "size", F.col("b").alias("label"), *left).checkpoint(eager=True)
    state = state.select("*", *[F.lit(0.0).alias(f"x_{c}") for c in columns], *[(F.col(f"r_{c}") / F.col("size")).alias(c) for c in columns])
    start = state.agg(*[F.sum(F.col(f"r_{c}") * F.col(c)) for c in columns]).first()
    least = np.maximum(np.array([v or 0.0 for v in start]) * TOLERANCE ** 2, rounding)
    while True:
        state = state.join(there_and_back(state.select("b", "label", *columns), columns), "b")
        # q: what the levels in direction c would add to every member's sum
        state = state.withColumns({f"q_{c}": F.col("size") * F.col(c) - F.col(f"q_{c}") for c in columns}).checkpoint(eager=True)
        r, q = (lambda c: F.col(f"r_{c}")), (lambda c: F.col(f"q_{c}"))
        sums = state.agg(F.sum((F.col("met") != F.col("label")).cast("long")),
                         *[F.sum(e) for c in columns for e in (
                             r(c) * r(c) / F.col("size"), F.col(c) * q(c), r(c) * q(c) / F.col("size"), q(c) * q(c) / F.col("size"))]).first()
        # summed anew each round: carried on from round to round, the first round's rounding error would never go away
        norm, along, cross, square = np.array([v or 0.0 for v in sums[1:]]).reshape(-1, 4).T
        step = np.divide(norm, along, out=np.zeros(len(columns)), where=(along > 0) & (norm > least))
        after = np.maximum(norm - 2 * step * cross + step ** 2 * square, 0.0)
        turn = np.divide(after, norm, out=np.zeros(len(columns)), where=norm > 0)
        state = state.select("b", "size", F.col("met").alias("label"), *[e for c, s, t in zip(columns, step.tolist(), turn.tolist()) for e in (
            (F.col(f"x_{c}") + s * F.col(c)).alias(f"x_{c}"), (r(c) - s * q(c)).alias(f"r_{c}"),
            ((r(c) - s * q(c)) / F.col("size") + t * F.col(c)).alias(c))])
        if not sums[0] and (after <= least).all():
            return state.select("b", *[f"x_{c}" for c in columns]), state.select("label").distinct().count()


def two_way_fit(sample: DataFrame, first: str, second: str, response: str, terms: Sequence[str]) -> Fit:
    """Slopes of ``terms`` with a free level for every ``first`` and every ``second``.

    Standard errors are classical, with as many degrees of freedom taken as there
    are levels that the data can tell apart."""
    ensure_checkpoint_dir(sample.sparkSession)
    names = [*terms, response]
    columns = [f"v{i}" for i in range(len(names))]
    rows = sample.select(_key(F.col(first)).alias("a"), _key(F.col(second)).alias("b"),
                         *[F.col(n).cast("double").alias(c) for n, c in zip(names, columns)]).checkpoint(eager=True)
    n_obs, n_first, n_second = rows.agg(F.count(F.lit(1)), F.count_distinct("a"), F.count_distinct("b")).first()
    if not n_obs:
        return Fit([], np.zeros(0), np.zeros((0, 0)), 0, 0.0, 0.0, 0, 0)
    squares = rows.agg(*[F.sum(F.col(c) * F.col(c)) for c in columns]).first()
    rounding = np.array([v or 0.0 for v in squares]) * ROUNDING ** 2
    levels, groups = _levels(rows, columns, rounding)
    cleared = rows.join(levels, "b").select("a", *[(F.col(c) - F.col(f"x_{c}")).alias(c) for c in columns])
    means = cleared.groupBy("a").agg(*[F.avg(c).alias(f"m_{c}") for c in columns])
    left = cleared.join(means, "a").select(*[(F.col(c) - F.col(f"m_{c}")).alias(c) for c in columns])
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    products = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, left.agg(*[F.sum(F.col(columns[i]) * F.col(columns[j])) for i, j in pairs]).first()):
        products[i, j] = products[j, i] = total
    varied = np.flatnonzero(np.diag(products)[:-1] > rounding[:-1])
    kept = [int(varied[i]) for i in independent_columns(products[np.ix_(varied, varied)])]
    xx, xy, yy = products[np.ix_(kept, kept)], products[kept, -1], products[-1, -1]
    estimate = np.linalg.solve(xx, xy)
    rss, n_levels = float(yy - estimate @ xy), n_first + n_second - groups
    df = n_obs - len(kept) - n_levels
    cov = (rss / df if df > 0 else np.nan) * np.linalg.inv(xx)
    return Fit([terms[i] for i in kept], estimate, cov, df, rss, float(yy), n_obs, n_levels)
