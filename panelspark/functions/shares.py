"""Resolving one market share per published line.

Published share files carry the same information three ways - a fraction, a
revenue and a total, and a percentage - each of which may be missing or
malformed.  The first usable source wins and the result is clamped to [0, 1].
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions._cols import as_col
from panelspark.functions.numbers import plain_number
from panelspark.functions.text import trim_unicode


def finite(c: Column) -> Column:
    """Null for NaN and +/-infinity, the value otherwise (Spark orders NaN
    above infinity, so one comparison rejects all three)."""
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def clamp01(c: Column) -> Column:
    """Clamp to [0, 1]; a null stays null (``least``/``greatest`` alone would not)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def ratio_if_positive(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` when both are non-null and the denominator is > 0."""
    n, d = finite(as_col(numerator)), finite(as_col(denominator))
    return F.when(n.isNotNull() & d.isNotNull() & (d > 0), n / d)


def raw_share(market_share: Column | str, revenue: Column | str, total: Column | str,
              share_pct: Column | str | None) -> Column:
    """First available of: the fraction, revenue / total, percent / 100."""
    candidates = [
        plain_number(trim_unicode(market_share)),
        ratio_if_positive(revenue, total),
    ]
    if share_pct is not None:
        candidates.append(plain_number(trim_unicode(share_pct)) / F.lit(100.0))
    return F.coalesce(*candidates)


def resolved_share(market_share: Column | str, revenue: Column | str, total: Column | str,
                   share_pct: Column | str | None) -> Column:
    """:func:`raw_share` clamped to [0, 1]; null when no source is usable."""
    return clamp01(raw_share(market_share, revenue, total, share_pct))
