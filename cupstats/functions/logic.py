"""Conditionals and NULL-propagating aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupstats.functions._util import ColumnOrName, col


def case_when(branches: Sequence[tuple[Column, ColumnOrName]],
              default: ColumnOrName | None = None) -> Column:
    """First branch whose condition is true wins.

    A NULL condition does not hold, and with no default a row where no branch
    holds is NULL.
    """
    if not branches:
        raise ValueError("case_when needs at least one branch")
    out = None
    for cond, value in branches:
        value_col = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, value_col) if out is None else out.when(cond, value_col)
    if default is not None:
        out = out.otherwise(default if isinstance(default, Column) else F.lit(default))
    return out


def if_else(cond: Column, yes: ColumnOrName, no: ColumnOrName) -> Column:
    """Two-way choice where an unknown (NULL) condition gives NULL."""
    yes_col = yes if isinstance(yes, Column) else F.lit(yes)
    no_col = no if isinstance(no, Column) else F.lit(no)
    return F.when(cond, yes_col).when(~cond, no_col)


def strict_sum(c: ColumnOrName) -> Column:
    """Sum that is NULL when any input is NULL and 0 over no rows.

    Spark's ``sum`` skips NULLs and returns NULL on empty input; this is the
    arithmetic a spreadsheet or data-frame sum without NULL removal does.
    All three parts are ordinary partial aggregates, so the sum is computed
    map-side before any shuffle.
    """
    value = col(c)
    return F.when(F.count(value) == F.count(F.lit(1)), F.coalesce(F.sum(value), F.lit(0)))


def strict_count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` holds; NULL if it is unknown on any row."""
    return strict_sum(cond.cast("long"))


def strict_sum_over(c: ColumnOrName, window) -> Column:
    """:func:`strict_sum` as a window aggregate, kept on every row."""
    value = col(c)
    return F.when(F.count(value).over(window) == F.count(F.lit(1)).over(window),
                  F.coalesce(F.sum(value).over(window), F.lit(0)))
