"""Panel window features over ``Window.partitionBy(entity).orderBy(period)``.

Lags step by *row* within an entity, in period order; on a dense panel this is
the previous calendar year.  Each entity's rows live in one partition after a
single hash exchange on the entity, and every feature below reuses it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from panelspark.functions._cols import as_col


def entity_window(entity: str | Sequence[str], period: str) -> WindowSpec:
    """Rows of one entity in period order."""
    keys = [entity] if isinstance(entity, str) else list(entity)
    return Window.partitionBy(*keys).orderBy(F.col(period).asc_nulls_last())


def lag1(value: Column | str, w: WindowSpec) -> Column:
    """Value of the previous row of the entity; null on its first row."""
    return F.lag(as_col(value), 1).over(w)


def first_difference(value: Column | str, w: WindowSpec) -> Column:
    """``value - lag(value)``."""
    return as_col(value) - lag1(value, w)


def relative_change(value: Column | str, lagged: Column) -> Column:
    """``value / lag - 1`` where the lag is > 0, else null."""
    return F.when(lagged > 0, as_col(value) / lagged - F.lit(1.0))


def rolling_sd(value: Column | str, w: WindowSpec, rows: int = 3) -> Column:
    """Sample standard deviation of the non-null values among this and the
    ``rows - 1`` previous rows; null on an entity's first ``rows - 1`` rows or
    when fewer than two values are present."""
    frame = w.rowsBetween(-(rows - 1), Window.currentRow)
    return F.when(F.row_number().over(w) >= rows, F.stddev_samp(as_col(value)).over(frame))


def masked_by_activity(value: Column | str, active: Column | str, w: WindowSpec) -> Column:
    """``value`` where this row and the entity's previous row are both active."""
    a = as_col(active)
    return F.when(a & lag1(a, w), as_col(value))
