"""Exact money arithmetic.

Raw amounts are doubles.  They are cast to ``decimal(38,9)`` (rounded half up,
NaN treated as NULL) so that sums are exact and independent of row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.schemas import MONEY


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_money(c: Column | str) -> Column:
    """Double to decimal(38,9), half up; NaN becomes NULL."""
    return nan_to_null(c).cast(MONEY)


def exact_mean(c: Column | str) -> Column:
    """Mean of a decimal(38,9) column as decimal(38,9), rounded half up.

    Division of the exact sum by the count keeps the result in decimal; an
    empty or all-NULL group gives NULL.
    """
    c = _col(c)
    return F.try_divide(F.sum(c), F.count(c)).cast(MONEY)


def round_half_away_to_long(c: Column | str) -> Column:
    """Floating point to bigint, rounding half away from zero (not truncating)."""
    return F.round(nan_to_null(c)).cast("long")
