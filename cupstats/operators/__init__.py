"""Table operators that work on any DataFrame."""

from cupstats.operators.aggregates import (
    aggregate_ratio,
    conditional_count,
    distinct_rows_first_seen,
    distinct_values,
    first_value,
    row_count,
)
from cupstats.operators.columns import (
    clean_name,
    clean_names,
    derive_columns,
    drop_column_ranges,
    project_derived,
    pull_column,
    with_clean_names,
)
from cupstats.operators.joins import bounded_broadcast, left_join_null_safe
from cupstats.operators.ordering import (
    first_row_per_group,
    global_row_number,
    nth_distinct_value,
    nulls_last,
    number_within_groups,
    order_struct,
    prepend_row,
)
from cupstats.operators.reshape import (
    group_to_lists,
    separate_column,
    union_distinct,
    unpivot_all,
    unpivot_columns,
)
from cupstats.operators.windows import group_last, group_sum

__all__ = [
    "aggregate_ratio", "bounded_broadcast", "clean_name",
    "conditional_count", "derive_columns", "distinct_rows_first_seen",
    "distinct_values", "drop_column_ranges", "first_row_per_group", "first_value",
    "global_row_number", "group_last", "group_sum", "group_to_lists",
    "left_join_null_safe", "nth_distinct_value", "nulls_last",
    "number_within_groups", "order_struct", "prepend_row", "project_derived",
    "pull_column", "row_count", "separate_column", "union_distinct",
    "unpivot_all", "unpivot_columns", "with_clean_names",
]
