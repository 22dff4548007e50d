"""Party codes to political blocs.

Matching is exact: case and spaces matter, so ``'FRP'`` or ``' H'`` fall into
``Other``.  The lists are parameters; the defaults below are the usual Norwegian
blocs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions._cols import as_col

# Party codes counted as the left bloc in Norwegian council elections.
LEFT_PARTIES = ("A", "SV", "RØDT", "MDG", "SP")
# Party codes counted as the right bloc.
RIGHT_PARTIES = ("H", "FrP", "V", "KrF")


def party_bloc(party_code: Column | str, left: Sequence[str] = LEFT_PARTIES,
               right: Sequence[str] = RIGHT_PARTIES) -> Column:
    """``'Left'``, ``'Right'`` or ``'Other'``; the first matching list wins."""
    c = as_col(party_code)
    return (
        F.when(c.isin(*left), F.lit("Left"))
        .when(c.isin(*right), F.lit("Right"))
        .otherwise(F.lit("Other"))
    )


def majority_label(left_seats: Column | str, right_seats: Column | str) -> Column:
    """Bloc with more seats; a tie is ``'Other'``.  Seats of other parties never decide."""
    lft, rgt = as_col(left_seats), as_col(right_seats)
    return F.when(lft > rgt, F.lit("Left")).when(rgt > lft, F.lit("Right")).otherwise(F.lit("Other"))
