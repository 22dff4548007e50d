"""Unicode-aware trimming, squishing and the join-key spellings of entity names.

Spark's ``trim`` and the plain ``\\s`` class only know ASCII white space, so a
trailing no-break space would survive them.  With the ``(?U)`` flag Java's
regex engine uses the Unicode White_Space property, which covers NBSP,
U+2000..U+200A, U+202F, U+205F and U+3000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions._cols import as_col

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"


def trim_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(as_col(c), _EDGE_SPACE, "")


def squish_unicode(c: Column | str) -> Column:
    """Trim, then collapse every inner run of Unicode white space to one space."""
    return F.regexp_replace(trim_unicode(c), _SPACE_RUN, " ")


def key_upper(c: Column | str) -> Column:
    """Unicode upper case (å to Å, ø to Ø); spaces untouched."""
    return F.upper(as_col(c))


def key_upper_trim(c: Column | str) -> Column:
    """Upper case, then trimmed of Unicode white space; inner spaces kept."""
    return trim_unicode(F.upper(as_col(c)))


def key_lower_squish(c: Column | str) -> Column:
    """Lower case, trimmed, inner white-space runs collapsed to one space."""
    return squish_unicode(F.lower(as_col(c)))
