"""Arithmetic and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupstats.functions._util import ColumnOrName, col


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Floating-point division; NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def format_percent(c: ColumnOrName, digits: int = 1) -> Column:
    """A ratio as a percentage label: 0.6 gives ``60.0%``, NULL stays NULL.

    The value times 100 is rounded half to even to ``digits`` decimals and
    printed with exactly that many decimals and no grouping separators.
    """
    scaled = F.bround(col(c).cast("double") * 100, digits)
    text = F.format_number(scaled, digits)
    return F.concat(F.regexp_replace(text, ",", ""), F.lit("%"))
