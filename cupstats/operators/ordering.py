"""Ordering operators: stable sorts, first rows, n-th values, row numbers.

Spark keeps no row order, so every operator here takes an explicit order:
a list of columns (ascending) ending in a unique tie-breaker such as a sheet
row number.  Use :func:`nulls_last` to put missing values after present ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupstats.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def nulls_last(c: str | Column) -> list[Column]:
    """Ascending order keys that put NULLs after every value."""
    column = F.col(c) if isinstance(c, str) else c
    return [column.isNull(), column]


def order_struct(keys: Sequence[Column]) -> Column:
    """One comparable struct over ascending ``keys``, for ``min_by``/``max_by``."""
    return F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)])


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "point_index",
                      partitions: int | None = None) -> DataFrame:
    """Number every row of ``df`` from 0 in ``order`` without a single-task sort.

    The rows are range-partitioned and sorted by ``order`` and written to the
    shared checkpoint folder (so partition contents are fixed); each row's
    position inside its partition plus the row count of all earlier partitions
    gives its global number.  Only the per-partition counts (one row per
    partition) pass through a single task.  ``order`` must be a total order
    (end it with a unique column) for the numbering to be deterministic.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [k.alias(f"_o{i}") for i, k in enumerate(order)]
    key_names = [f"_o{i}" for i in range(len(keys))]
    ranged = (df.select("*", *keys)
                .repartitionByRange(n, *key_names)
                .sortWithinPartitions(*key_names)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    ranged = ranged.withColumns({"_part": part, "_local": local})
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: the running total is cheap in one task.
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")
                             .rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    offsets = F.broadcast(offsets.fillna(0, subset=["_offset"]))
    numbered = ranged.join(offsets, "_part")
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name))


def first_row_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                        columns: Sequence[str]) -> DataFrame:
    """Values of ``columns`` from each group's first row in ``order``.

    Computed as a ``min_by`` aggregate with map-side partial aggregation, so a
    group holding a large share of the rows does not land whole in one task.
    """
    o = order_struct(order)
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), o).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_first")[c].alias(c) for c in columns])


def number_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                         name: str = "point_index", steps: Sequence[Column] = ()) -> DataFrame:
    """0-based row number inside each group of ``keys`` in ``order``.

    ``order`` must be a total order within a group for the numbering to be
    deterministic.  Without ``steps`` each group is sorted in one task, which is
    right for groups of bounded size (the cups of a team, say).

    Groups that grow with the data need ``steps``: leading keys of ``order`` with a
    bounded number of values, such as kick-off times.  Rows are counted per step,
    a step's rows follow those of all steps before it, and only the rows of one
    step are sorted together, so a group with a large share of the rows is
    spread over many tasks.
    """
    if not steps:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))
    stepped = df.withColumn("_step", order_struct(steps))
    before = Window.partitionBy(*keys).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stepped.groupBy(*keys, "_step").agg(F.count(F.lit(1)).alias("_rows")).select(
        *keys, "_step", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, "_step").orderBy(*order)
    n, o = stepped.withColumn("_place", F.row_number().over(within)).alias("n"), offsets.alias("o")
    same = [F.col(f"n.{k}").eqNullSafe(F.col(f"o.{k}")) for k in [*keys, "_step"]]
    return n.join(o, same).select(*[F.col(f"n.{c}").alias(c) for c in df.columns],
                                  (F.col("_before") + F.col("_place") - 1).cast("int").alias(name))


def nth_distinct_value(df: DataFrame, keys: Sequence[str], value: Column, index: int,
                       null_last: bool = True, name: str = "value") -> DataFrame:
    """Per group, the ``index``-th (0-based) distinct ``value`` in ascending order.

    NULL counts as one value (last when ``null_last``).  Groups with fewer
    distinct values give no row.  Values are deduplicated with a partial
    aggregate, and the filter on the row number lets Catalyst keep only the
    first ``index + 1`` values of each group in every task before the
    shuffle (a window group limit), so a large group never moves whole.
    """
    distinct = df.select(*keys, value.alias(name)).distinct()
    order = nulls_last(name) if null_last else [F.col(name)]
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = distinct.withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") == index + 1).drop("_rn")


def prepend_row(df: DataFrame, row: dict, order: Sequence[Column], name: str = "point_index") -> DataFrame:
    """Put a constant row first, then ``df``'s rows numbered in ``order`` from 1.

    ``df`` is expected to be small (a selector list); it is numbered with a
    single window.
    """
    w = Window.orderBy(*order)
    numbered = df.select(F.row_number().over(w).cast("int").alias(name), *df.columns)
    spark = df.sparkSession
    first = spark.createDataFrame([tuple([0] + [row[c] for c in df.columns])],
                                  numbered.schema)
    return first.unionByName(numbered)
