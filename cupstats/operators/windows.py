"""Group values put back on every row, without collapsing rows.

Both operators aggregate first and join the per-group result back, instead
of using a window partitioned by the group keys: a window would move every row
of a group into one task, while the aggregate is reduced map-side and the
per-group table it produces is small enough for adaptive execution to
broadcast.  Group keys match NULL to NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupstats.functions.logic import strict_sum
from cupstats.operators.joins import bounded_broadcast
from cupstats.operators.ordering import order_struct


def attach_group_value(df: DataFrame, per_group: DataFrame, keys: Sequence[str],
                       name: str) -> DataFrame:
    """Left-join the per-group column ``name`` onto ``df`` (NULL keys match)."""
    g = per_group.alias("g")
    d = df.alias("d")
    cond = [F.col(f"d.{k}").eqNullSafe(F.col(f"g.{k}")) for k in keys]
    return d.join(g, cond, "left").select("d.*", F.col(f"g.{name}").alias(name))


def group_sum(df: DataFrame, keys: Sequence[str], value: Column, name: str,
              broadcast_rows: int | None = None) -> DataFrame:
    """Each row gets the strict (NULL-propagating) sum of ``value`` over its group.

    With ``broadcast_rows``, the per-group table is counted and broadcast when
    it has at most that many rows, so ``df`` is not shuffled by the group
    keys (a group holding a large share of the rows would fill one task).
    """
    per_group = df.groupBy(*keys).agg(strict_sum(value).alias(name))
    if broadcast_rows is not None:
        per_group = bounded_broadcast(per_group, broadcast_rows)
    return attach_group_value(df, per_group, keys, name)


def group_last(df: DataFrame, keys: Sequence[str], value: Column, order: Sequence[Column],
               name: str, broadcast_rows: int | None = None) -> DataFrame:
    """Each row gets ``value`` from its group's last row in ``order``.

    The whole group counts, not only the rows before the current one.
    ``broadcast_rows`` is as for :func:`group_sum`.
    """
    per_group = df.groupBy(*keys).agg(F.max_by(value, order_struct(order)).alias(name))
    if broadcast_rows is not None:
        per_group = bounded_broadcast(per_group, broadcast_rows)
    return attach_group_value(df, per_group, keys, name)


def trailing_counts(df: DataFrame, keys: Sequence[str], index: str, size: int,
                    flags: dict[str, Column], rows_name: str = "window_rows") -> DataFrame:
    """Counts over each row's trailing window of ``size`` positions in its group.

    ``index`` numbers the rows of each group 0, 1, 2, ... (see
    :func:`cupstats.operators.ordering.number_within_groups`).  For every row
    the result adds ``rows_name``, the number of rows at positions
    ``index - size + 1`` to ``index``, and one column per entry of ``flags``:
    how many of those rows have the flag true, or NULL when the flag is
    unknown on any of them.

    Each row is sent to the ``size`` positions whose windows contain it and
    the copies are counted per (group, position).  That aggregate is keyed by
    the position as well as the group, so a group holding a large share of
    the rows is spread over all tasks instead of being sorted in one, as a
    window partitioned by the group would be.  ``size`` is a small constant
    (a form guide looks back a handful of matches), so the copies stay few.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    step = F.col("_step")
    spread = df.select(
        *keys,
        F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("_step"),
        F.col(index).alias("_index"),
        *[flag.alias(f"_flag_{name}") for name, flag in flags.items()],
        F.struct(*[F.col(c) for c in df.columns]).alias("_row"),
    ).select(
        *keys,
        (F.col("_index") + step).alias("_target"),
        *[F.col(f"_flag_{name}") for name in flags],
        # Only the row's own copy carries its columns; the other copies
        # carry just the flags they contribute.
        F.when(step == 0, F.col("_row")).alias("_row"),
    )
    measures = [F.count(F.lit(1)).alias(rows_name), F.max("_row").alias("_row")]
    for name in flags:
        f = F.col(f"_flag_{name}").cast("long")
        measures.append(F.when(F.count(f) == F.count(F.lit(1)),
                               F.coalesce(F.sum(f), F.lit(0))).alias(name))
    counted = spread.groupBy(*keys, "_target").agg(*measures)
    own = counted.where(F.col("_row").isNotNull())
    return own.select(*[F.col("_row")[c].alias(c) for c in df.columns],
                      F.col(rows_name), *[F.col(name) for name in flags])
