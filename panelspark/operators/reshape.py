"""Reshaping: header normalisation, positional names, wide-to-long and
long-to-wide."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_YEAR_HEADER = re.compile(r"^X?([0-9]{4})$")


def normalized_header(name: str) -> str:
    """``'X2017'`` or ``' 2017 '`` becomes ``'2017'``; other headers are only trimmed."""
    trimmed = name.strip()
    m = _YEAR_HEADER.match(trimmed)
    return m.group(1) if m else trimmed


def normalize_year_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalized_header`; rows are unchanged."""
    return df.toDF(*[normalized_header(c) for c in df.columns])


def year_columns(df: DataFrame) -> list[tuple[str, int]]:
    """``(column, year)`` for headers that are four digits with an optional ``X``."""
    found = []
    for c in df.columns:
        m = _YEAR_HEADER.match(c.strip())
        if m:
            found.append((c, int(m.group(1))))
    return found


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give the first ``len(names)`` columns new names by position; the rest keep theirs."""
    if len(names) > len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*(list(names) + df.columns[len(names):]))


def unpivot_years(df: DataFrame, ids: Sequence[str], value_name: str,
                  year_name: str = "year") -> DataFrame:
    """One row per (input row, year column); null cells stay as rows.

    Written with the SQL ``stack`` generator: each year is a literal next to
    its column, so no name-to-year lookup runs per row, and expressions
    evaluated above the Generate node stay inside whole-stage codegen (above
    ``DataFrame.unpivot``'s Expand, shared subexpressions hit a codegen compile
    failure in Spark 4.1 and fell back to interpretation).
    """
    years = year_columns(df)
    if not years:
        raise ValueError("no year columns among " + ", ".join(df.columns))
    pairs = ", ".join(f"{y}, `{c.replace('`', '``')}`" for c, y in years)
    cells = F.expr(f"stack({len(years)}, {pairs})").alias(year_name, value_name)
    return df.select(*ids, cells)


def pivot_fill_zero(df: DataFrame, keys: Sequence[str], category: str, categories: Sequence[str],
                    value: str, names: Sequence[str] | None = None) -> DataFrame:
    """Long to wide: one summed column per listed category, absent cells 0.

    The category values are given, so Spark plans one aggregation with a
    conditional sum per category and no extra pass to discover the values.
    """
    out_names = list(names) if names is not None else list(categories)
    aggs = [
        F.coalesce(F.sum(F.when(F.col(category) == F.lit(cat), F.col(value))), F.lit(0)).alias(n)
        for cat, n in zip(categories, out_names)
    ]
    return df.groupBy(*keys).agg(*aggs)
