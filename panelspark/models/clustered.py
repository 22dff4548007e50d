"""Standard errors of within fits that allow any correlation among an entity's rows.

Each entity's demeaned regressors times residuals are summed to one score.  The
outer products of all scores, summed on the executors, give the middle of the
covariance ``A M A``; only ``K x K`` numbers reach the driver.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.models.estimators import Fit, within_fit
from panelspark.models.moments import panel_moments


def clustered_fit(sample: DataFrame, entity: str, response: str, terms: Sequence[str]) -> Fit:
    """The within fit with its covariance clustered by ``entity``, without a small-sample factor."""
    m = panel_moments(sample, entity, response, terms, between=False)
    fit = within_fit(m)
    kept = fit.extra["kept"]
    if not kept:
        return fit
    w = Window.partitionBy(entity)
    demeaned = {f"_d{i}": F.col(c).cast("double") - F.avg(F.col(c).cast("double")).over(w)
                for i, c in enumerate([*fit.terms, response])}
    rows = sample.select(entity, *[c.alias(n) for n, c in demeaned.items()])
    residual = F.col(f"_d{len(kept)}")
    for i, estimate in enumerate(fit.estimate):
        residual = residual - F.lit(float(estimate)) * F.col(f"_d{i}")
    scores = rows.groupBy(entity).agg(*[F.sum(F.col(f"_d{i}") * residual).alias(f"_s{i}") for i in range(len(kept))])
    pairs = [(i, j) for i in range(len(kept)) for j in range(i, len(kept))]
    sums = scores.agg(*[F.sum(F.col(f"_s{i}") * F.col(f"_s{j}")) for i, j in pairs]).first()
    middle = np.zeros((len(kept), len(kept)))
    for (i, j), total in zip(pairs, sums):
        middle[i, j] = middle[j, i] = total
    inverse = np.linalg.inv(m.within[np.ix_(kept, kept)])
    return dataclasses.replace(fit, cov=inverse @ middle @ inverse)
