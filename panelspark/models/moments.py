"""Cross-product sums of a panel, computed in one distributed pass.

One hash exchange on the entity puts each entity's rows together; a window
gives every row its entity size ``T`` and entity means, and a grouped
aggregation over ``T`` (one group per distinct entity size, a handful) sums

* ``d d'`` - products of entity-demeaned ``(x, y)`` (the within matrix), and
* ``m m'`` - products of entity means of ``(1, x, y)``, summed over rows, so an
  entity of size ``T`` contributes ``T m m'``.

Demeaning before multiplying keeps precision that raw sums of squares lose.
Only ``O(K^2)`` numbers per entity size reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class PanelMoments:
    terms: list[str]
    response: str
    n_obs: int
    n_entities: int
    within: np.ndarray             # over (x..., y), entity-demeaned
    between: dict[int, np.ndarray]  # per entity size T: sum over rows of m m' over (1, x..., y)
    rows: dict[int, int]            # rows per entity size T

    @property
    def k(self) -> int:
        return len(self.terms)


def _symmetric(values: dict[tuple[int, int], float], size: int) -> np.ndarray:
    out = np.zeros((size, size))
    for (i, j), v in values.items():
        out[i, j] = out[j, i] = 0.0 if v is None else float(v)
    return out


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def panel_moments(sample: DataFrame, entity: str, response: str, terms: Sequence[str],
                  between: bool = True) -> PanelMoments:
    cols = list(terms) + [response]
    w = Window.partitionBy(entity)
    projected = [F.count(F.lit(1)).over(w).alias("_T")]
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        projected.append((v - F.avg(v).over(w)).alias(f"_d{i}"))
        if between:
            projected.append(F.avg(v).over(w).alias(f"_m{i}"))
    rows = sample.select(*projected)

    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.sum(F.col(f"_d{i}") * F.col(f"_d{j}")).alias(f"w_{i}_{j}"))
    mean_cols = [F.lit(1.0)] + [F.col(f"_m{i}") for i in range(len(cols))]
    if between:
        for i in range(len(mean_cols)):
            for j in range(i, len(mean_cols)):
                aggs.append(F.sum(mean_cols[i] * mean_cols[j]).alias(f"b_{i}_{j}"))
    result = rows.groupBy("_T").agg(*aggs).collect()

    within = np.zeros((len(cols), len(cols)))
    between_by_t: dict[int, np.ndarray] = {}
    rows_by_t: dict[int, int] = {}
    for r in result:
        t = int(r["_T"])
        rows_by_t[t] = int(r["_rows"])
        within += _symmetric({(i, j): r[f"w_{i}_{j}"] for i in range(len(cols)) for j in range(i, len(cols))},
                             len(cols))
        if between:
            between_by_t[t] = _symmetric(
                {(i, j): r[f"b_{i}_{j}"] for i in range(len(mean_cols)) for j in range(i, len(mean_cols))},
                len(mean_cols))
    n_obs = sum(rows_by_t.values())
    n_entities = sum(cnt // t for t, cnt in rows_by_t.items())
    return PanelMoments(list(terms), response, n_obs, n_entities, within, between_by_t, rows_by_t)
