"""Joins where NULL keys match, with a size-checked broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables smaller than this many rows may be shipped to every
# executor; anything larger is shuffled.
DEFAULT_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Use it for dimension
    tables whose size does not follow the fact data; for sides derived inside
    a plan (aggregates), adaptive execution decides from their measured size.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_within(df: DataFrame, bound: DataFrame,
                     max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if ``bound`` has at most ``max_rows`` rows.

    ``bound`` must have at least as many rows as ``df`` (for example the
    distinct keys ``df`` is grouped by, taken from a much smaller table), so
    the size of an expensive ``df`` is proven without computing it.
    """
    n = bound.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def left_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                        suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left equi-join on ``keys`` where NULL equals NULL.

    Every left row pairs with every matching right row; an unmatched left row
    is kept once with NULLs on the right.  The output has the key columns
    once (taken from the left), then the other left columns, then the other
    right columns.  Non-key columns present on both sides get ``suffixes``.
    """
    keys = list(keys)
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    l = left.alias("l")
    r = right.alias("r")
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    joined = l.join(r, cond, "left")
    out = [F.col(f"l.{k}").alias(k) for k in keys]
    out += [F.col(f"l.{c}").alias(c + suffixes[0] if c in clash else c) for c in lcols]
    out += [F.col(f"r.{c}").alias(c + suffixes[1] if c in clash else c) for c in rcols]
    return joined.select(*out)
