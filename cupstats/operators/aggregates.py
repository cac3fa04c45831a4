"""Aggregations: distinct values, first appearances, NULL-aware counts and sums.

Every operator here is a ``groupBy`` aggregate, planned as a partial
(map-side) aggregate, a shuffle on the grouping keys and a final aggregate.
A group holding a large share of the rows is therefore reduced on every
executor before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupstats.functions.logic import strict_count_if, strict_sum
from cupstats.functions.numeric import ratio
from cupstats.operators.ordering import order_struct


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column (NULL once, if present)."""
    return df.select(column).distinct()


def distinct_rows_first_seen(df: DataFrame, columns: Sequence[str], order: Sequence[Column],
                             first: str = "first_row") -> DataFrame:
    """Distinct ``columns`` tuples with the smallest ``order`` at which each occurs.

    NULL counts as a value.  With a single-column order the ``first`` column
    holds that column's minimum; with several it holds the order struct.
    """
    o = order[0] if len(order) == 1 else order_struct(order)
    return df.groupBy(*columns).agg(F.min(o).alias(first))


def conditional_count(df: DataFrame, keys: Sequence[str], cond: Column, name: str) -> DataFrame:
    """Per group, rows where ``cond`` holds; NULL if it is unknown on any row."""
    return df.groupBy(*keys).agg(strict_count_if(cond).alias(name))


def row_count(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    """Rows per group; NULL keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def first_value(df: DataFrame, keys: Sequence[str], column: str, order: Sequence[Column]) -> DataFrame:
    """Per group, ``column`` on the group's first row in ``order``, even if NULL."""
    o = order[0] if len(order) == 1 else order_struct(order)
    return df.groupBy(*keys).agg(F.min_by(F.col(column), o).alias(column))


def aggregate_ratio(df: DataFrame, keys: Sequence[str], numerator: Column, denominator: Column,
                    names: tuple[str, str, str]) -> DataFrame:
    """Two aggregates and their quotient in one pass.

    ``names`` are (numerator, denominator, quotient).  The quotient is NULL
    when either aggregate is NULL or the denominator is 0.
    """
    num, den, quo = names
    return (df.groupBy(*keys)
              .agg(numerator.alias(num), denominator.alias(den))
              .withColumn(quo, ratio(num, den)))


__all__ = [
    "aggregate_ratio", "conditional_count", "distinct_rows_first_seen", "distinct_values",
    "first_value", "row_count", "strict_sum",
]
