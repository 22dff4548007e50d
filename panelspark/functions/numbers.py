"""Parsers for numbers written as text in three export conventions.

Each parser returns a ``(value, status)`` pair of Columns.  ``status`` is
``'missing'`` when the text is null or holds no digit, ``'ok'`` when a number
was read, and ``'rejected'`` otherwise, so a load can be audited with a single
``groupBy``.  All work is regex and cast expressions inside whole-stage codegen.

* :func:`parse_european_number` - decimal comma, dot and space thousands marks;
  every dot is a thousands mark, so ``'12.5'`` reads as 125.
* :func:`parse_accounting_number` - as above, plus U+2212 minus and negatives
  written in parentheses.
* :func:`parse_mixed_locale_amount` - free-form invoice amounts that mix
  decimal comma and decimal dot; the last separator followed by one or two
  digits decides which one is decimal.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from panelspark.functions._cols import as_col

# An optional sign, digits, and an optional point followed by digits.
PLAIN_SIGNED = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# The same, with only a leading hyphen-minus allowed.
PLAIN_MINUS = r"^-?[0-9]+(\.[0-9]+)?$"

# Space-like characters that the invoice exports use as thousands marks:
# no-break space, U+2000..U+200B, narrow no-break, medium math and ideographic space.
_EXOTIC_SPACES = "\u00a0\u2000-\u200b\u202f\u205f\u3000"
# One pass over a run of Unicode white space or space-like marks.
_SPACE_LIKE_RUN = "(?U)[\\s" + _EXOTIC_SPACES + "]+"


def plain_number(text: Column | str, pattern: str = PLAIN_SIGNED) -> Column:
    """Double value of ``text`` if it matches ``pattern`` exactly, else null."""
    t = as_col(text)
    return F.when(t.rlike(pattern), t.try_cast("double"))


def parse_status(raw: Column | str, value: Column) -> Column:
    """``missing`` / ``ok`` / ``rejected`` for a raw text and its parsed value."""
    r = as_col(raw)
    return (
        F.when(r.isNull() | ~r.rlike("[0-9]"), F.lit("missing"))
        .when(value.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("rejected"))
    )


def parse_european_number(raw: Column | str) -> tuple[Column, Column]:
    """Decimal comma with dot/space thousands marks; a lone ``.`` is missing."""
    r = as_col(raw)
    t = F.regexp_replace(r, r"(?U)\s", "")
    t = F.regexp_replace(t, r"\.", "")
    t = F.translate(t, ",", ".")
    value = F.when(r != ".", plain_number(t))
    return value, parse_status(r, value)


def parse_accounting_number(raw: Column | str) -> tuple[Column, Column]:
    """European separators plus U+2212 minus and parenthesised negatives.

    A value is parenthesised only when the raw cell starts with ``(`` and ends
    with ``)``; a leading space therefore keeps ``' (7,5)'`` positive, and
    ``'(-7,5)'`` is negative once, never twice.
    """
    r = as_col(raw)
    t = F.translate(r, "\u2212", "-")
    parenthesised = t.startswith("(") & t.endswith(")")
    t = F.regexp_replace(t, r"[()]", "")
    t = F.regexp_replace(t, r"(?U)\s", "")
    t = F.regexp_replace(t, r"\.", "")
    t = F.translate(t, ",", ".")
    t = F.regexp_replace(t, r"[^0-9.\-]", "")
    t = F.when(parenthesised & ~t.startswith("-"), F.concat(F.lit("-"), t)).otherwise(t)
    value = plain_number(t)
    return value, parse_status(r, value)


def normalize_amount_text(raw: Column | str) -> Column:
    """Map runs of white space and space-like thousands marks to one space, keep
    digits, ``,``, ``.``, ``-`` and space, then trim and collapse spaces."""
    t = F.regexp_replace(as_col(raw), _SPACE_LIKE_RUN, " ")
    t = F.regexp_replace(t, r"[^0-9,. \-]", "")
    return F.trim(F.regexp_replace(t, " {2,}", " "))


def parse_mixed_locale_amount(raw: Column | str, repair: bool = False) -> tuple[Column, Column]:
    """Free-form amount text with either decimal comma or decimal dot.

    A final comma plus 1-2 digits means decimal comma (dots are thousands
    marks); else a final dot plus 1-2 digits means decimal dot (commas are
    thousands marks); else every separator is dropped.  Spaces are only removed
    in the last branch, so ``'1 234,56'`` is rejected; ``repair=True`` removes
    spaces in every branch instead and also reads negatives written with U+2212
    or in parentheses, and whole amounts that end in ``,-``.
    """
    r = as_col(raw)
    if repair:
        t = F.regexp_replace(F.translate(r, "\u2212", "-"), _SPACE_LIKE_RUN, "")
        t = F.regexp_replace(t, r"([0-9]),-(?=[^0-9]*$)", "$1")  # '500,-' has no hundredths
        t = F.regexp_replace(normalize_amount_text(t), " ", "")
        parenthesised = r.rlike(r"(?s)^[^0-9]*\(.*[0-9][^0-9]*\)[^0-9]*$")
        t = F.regexp_replace(F.concat(F.when(parenthesised, "-").otherwise(""), t), "^--", "-")
    else:
        t = normalize_amount_text(r)
    comma_decimal = t.rlike(r",[0-9]{1,2}$")
    dot_decimal = t.rlike(r"\.[0-9]{1,2}$")
    normalized = (
        F.when(comma_decimal, F.translate(F.regexp_replace(t, r"\.", ""), ",", "."))
        .when(dot_decimal, F.regexp_replace(t, ",", ""))
        .otherwise(F.regexp_replace(t, r"[ ,.]", ""))
    )
    value = plain_number(normalized, PLAIN_MINUS)
    return value, parse_status(r, value)


def money_sum(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum of amounts with at most two decimals, free of binary rounding; null when all are null.

    Amounts are added as decimals, so ``0.1 + 0.2 - 0.3`` is exactly 0.  Those
    from 10^13 on, which a double no longer holds to the hundredth, are added
    as doubles.  ``over`` makes it a window sum.
    """
    a = as_col(amount)
    in_hundredths = F.abs(a) < F.lit(1e13)
    exact = F.sum(F.when(in_hundredths, a.try_cast("decimal(28,2)")))
    large = F.sum(F.when(~in_hundredths, a))
    if over is not None:
        exact, large = exact.over(over), large.over(over)
    exact = exact.cast("double")
    return F.coalesce(exact + large, exact, large)
