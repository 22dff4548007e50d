"""Coded entity labels such as ``'0301 Oslo (-2019)'``.

Statistical tables prefix each municipality with a four-digit code and may add
notes in parentheses.  The note is removed from the first ``(`` through the last
``)`` together with the white space before it; the code keeps its leading
zeros.  Labels without a leading code are country, county or group totals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions._cols import as_col
from panelspark.functions.text import trim_unicode


def clean_label(label: Column | str) -> Column:
    """Label with its parenthesised note removed, trimmed."""
    return trim_unicode(F.regexp_replace(as_col(label), r"(?sU)\s*\(.*\)", ""))


def is_coded(cleaned: Column) -> Column:
    """True when the cleaned label starts with four digits."""
    return cleaned.rlike("^[0-9]{4}")


def label_code(cleaned: Column) -> Column:
    """The four leading digits as text, null for uncoded labels."""
    return F.when(is_coded(cleaned), F.substring(cleaned, 1, 4))


def label_name(cleaned: Column) -> Column:
    """Text after the code and the white space that follows it, trimmed."""
    return F.when(is_coded(cleaned), trim_unicode(F.regexp_replace(cleaned, r"(?U)^[0-9]{4}\s*", "")))
