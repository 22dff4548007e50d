"""Global row numbers and exact order statistics without a single-task sort.

``row_number()`` over a window with no partition moves every row into one task.
:func:`number_rows` range-partitions the rows instead, numbers each partition
and adds the count of all rows before it.  Spark samples the split points; only
one count per partition reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: Sequence[tuple[str, bool]], name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1..n in the order of ``order`` (``(column, descending)`` pairs), nulls last.

    Equal sort keys get distinct numbers in an unspecified order and share a
    partition, so callers add a tie-breaking column.  The rows are checkpointed
    with their partition number, so a lost executor cannot renumber them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sort_cols = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in order]
    dealt = df.repartitionByRange(*sort_cols).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    offsets, before = [], 0
    for part, count in sorted(map(tuple, dealt.groupBy("_part").count().collect())):
        offsets.append((part, before))
        before += count
    starts = df.sparkSession.createDataFrame(offsets, "_part int, _before bigint")
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*sort_cols))
    return (dealt.withColumn(name, within).join(starts, "_part")
            .select(*df.columns, (F.col(name) + F.col("_before")).alias(name)))


def rank_by_total(df: DataFrame, total: str, name_col: str, rank: str = "rank") -> DataFrame:
    """1..n by ``total`` descending, equal totals by ``name_col`` ascending."""
    return number_rows(df, [(total, True), (name_col, False)], rank).withColumn(rank, F.col(rank).cast("int"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> list[float | None]:
    """Quantiles of the non-null ``value`` by linear interpolation between order
    statistics at position ``1 + p(N - 1)`` (the usual sample quantile).  Only
    the order statistics needed reach the driver."""
    # a tie-breaker spreads a heavily repeated value over several partitions
    values = (df.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull())
              .withColumn("_tie", F.monotonically_increasing_id()))
    ranked = number_rows(values, [("_v", False), ("_tie", False)], "_pos")
    n = ranked.count()
    if n == 0:
        return [None for _ in probs]
    positions = [1 + p * (n - 1) for p in probs]
    needed = sorted({k for h in positions for k in (math.floor(h), math.ceil(h))})
    picked = dict(map(tuple, ranked.where(F.col("_pos").isin(needed)).select("_pos", "_v").collect()))
    return [picked[math.floor(h)] + (h - math.floor(h)) * (picked[math.ceil(h)] - picked[math.floor(h)]) for h in positions]
