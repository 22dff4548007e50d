"""Year-on-year comparison of supplier distributions without a self-join.

Each share line contributes ``+share`` to its own year and ``-share`` to the
next calendar year.  Summing per (entity, year, supplier) gives the change
``share(t) - share(t-1)`` with absent sides counted as 0 - the same rows a full
outer join of a year on the previous year would give, from one read of the
input and one partial-aggregating shuffle.  Entrants, leavers and stayers come
from presence flags on the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.shares import clamp01


def _current_and_next(df: DataFrame, keys: Sequence[str], year: str, item: str,
                      share: str | None) -> DataFrame:
    """Two rows per input row: the row in its own year and in the next year."""
    s = F.coalesce(F.col(share), F.lit(0.0)) if share else F.lit(0.0)
    both = F.array(
        F.struct(F.col(year).alias("_year"), s.alias("_t"), F.lit(0.0).alias("_tm1"),
                 F.lit(1).alias("_in_t"), F.lit(0).alias("_in_tm1")),
        F.struct((F.col(year) + 1).alias("_year"), F.lit(0.0).alias("_t"), s.alias("_tm1"),
                 F.lit(0).alias("_in_t"), F.lit(1).alias("_in_tm1")),
    )
    return df.select(*keys, F.col(item), F.explode(both).alias("_side")).select(
        *keys, F.col("_side._year").alias(year), F.col(item), "_side._t", "_side._tm1",
        "_side._in_t", "_side._in_tm1",
    )


def align_previous_period(shares: DataFrame, keys: Sequence[str], year: str, item: str,
                          share: str) -> DataFrame:
    """One row per (keys, year, item) present in ``year`` or ``year - 1``:
    ``share_t`` and ``share_tm1``, with an absent row or a null share as 0.

    ``shares`` must hold one row per (keys, year, item)."""
    sides = _current_and_next(shares, keys, year, item, share)
    return sides.groupBy(*keys, year, item).agg(
        F.sum("_t").alias("share_t"), F.sum("_tm1").alias("share_tm1")
    )


def share_turnover(aligned: DataFrame, keys: Sequence[str], year: str) -> DataFrame:
    """Total variation distance between consecutive years and loyalty = clamp(1 - tvd)."""
    tvd = F.lit(0.5) * F.sum(F.abs(F.col("share_t") - F.col("share_tm1")))
    return aligned.groupBy(*keys, year).agg(tvd.alias("tvd")).withColumn(
        "loyalty", clamp01(F.lit(1.0) - F.col("tvd"))
    )


def switches(aligned: DataFrame, keys: Sequence[str], year: str, item: str) -> DataFrame:
    """Share that moves between items per (keys, year): ``from_item``, ``to_item`` and ``moved``.

    Each loser's loss is spread over the gainers in proportion to their gains,
    and what a group loses or gains beyond the smaller of its two totals moves
    nowhere.  ``aligned`` comes from ``align_previous_period``.  A group makes
    one row per loser and gainer, which is what the result consists of."""
    changed = aligned.select(*keys, year, item, (F.col("share_t") - F.col("share_tm1")).alias("_change"))
    gain, loss = F.greatest("_change", F.lit(0.0)), F.greatest(-F.col("_change"), F.lit(0.0))
    totals = changed.groupBy(*keys, year).agg(F.greatest(F.sum(gain), F.sum(loss)).alias("_larger"))
    losers = changed.filter("_change < 0").select(*keys, year, F.col(item).alias("from_item"), (-F.col("_change")).alias("_lost"))
    gainers = changed.filter("_change > 0").select(*keys, year, F.col(item).alias("to_item"), F.col("_change").alias("_gained"))
    return (losers.join(totals, [*keys, year]).join(gainers, [*keys, year])
            .select(*keys, year, "from_item", "to_item", (F.col("_lost") * F.col("_gained") / F.col("_larger")).alias("moved")))


def entries_exits(lines: DataFrame, keys: Sequence[str], year: str, item: str) -> DataFrame:
    """Per (keys, year) with lines in ``year`` or ``year - 1``: items that enter,
    leave or stay.  Presence counts, whatever the line's values."""
    sides = _current_and_next(lines, keys, year, item, None)
    per_item = sides.groupBy(*keys, year, item).agg(
        F.max("_in_t").alias("_in_t"), F.max("_in_tm1").alias("_in_tm1")
    )
    now, before = F.col("_in_t") == 1, F.col("_in_tm1") == 1
    return per_item.groupBy(*keys, year).agg(
        F.count(F.when(now & ~before, 1)).alias("entrants"),
        F.count(F.when(before & ~now, 1)).alias("leavers"),
        F.count(F.when(now & before, 1)).alias("stayers"),
    )
