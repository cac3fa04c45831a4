"""Reshaping: unpivot, split packed strings, group values into lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                    key: str = "key", value: str = "value") -> DataFrame:
    """Turn ``columns`` into (key, value) rows, keeping ``ids`` and NULL values.

    Planned as a single ``Expand`` inside the scan's code-generated stage: no
    shuffle, one output row per input row and chosen column.
    """
    return df.unpivot(list(ids), list(columns), key, value)


def unpivot_all(df: DataFrame, key: str = "key", value: str = "value",
                ids: Sequence[str] = ()) -> DataFrame:
    """Turn every column except the identifying ``ids`` into (key, value) rows."""
    return df.unpivot(list(ids), [c for c in df.columns if c not in ids], key, value)


def separate_column(df: DataFrame, column: str, into: Sequence[str], sep: str,
                    keep: Sequence[str] | None = None) -> DataFrame:
    """Split a packed string into named columns and drop it.

    Pieces beyond ``len(into)`` are discarded and missing ones are NULL, so a
    separator inside a field shifts the later fields.  A NULL input gives NULL
    in every output column.
    """
    parts = F.split(F.col(column), _literal_regex(sep))
    new = [F.get(parts, i).alias(name) for i, name in enumerate(into)]
    others = [c for c in (df.columns if keep is None else keep) if c != column]
    return df.select(*others, *new)


def group_to_lists(df: DataFrame, key: str, value: str, order: str,
                   lists: str = "values", index: str = "point_index") -> DataFrame:
    """One row per non-NULL key with the list of its values in ``order``.

    Repeated values are kept.  ``index`` numbers the keys from 0 in code-point
    order.  The list of one key is assembled by a single task, so this suits
    keys whose groups are known to be small (selector lists, lookup tables).
    """
    listed = (df.where(F.col(key).isNotNull())
                .groupBy(key)
                .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"),
                                                          F.col(value).alias("v"))))
                     .alias("_items")))
    listed = listed.select(key, F.transform("_items", lambda s: s["v"]).alias(lists))
    # The key list itself is small (one row per key); its numbering is a
    # global ordering over those rows only.
    from pyspark.sql import Window
    w = Window.orderBy(F.col(key).cast(T.StringType()))
    return listed.select((F.row_number().over(w) - 1).cast("int").alias(index), key, lists)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Distinct rows of the union of same-shaped tables (NULL is a value)."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out.distinct()


def _literal_regex(sep: str) -> str:
    import re
    return re.escape(sep)
