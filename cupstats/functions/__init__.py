"""Column expressions used across the library (all JVM-side built-ins)."""

from cupstats.functions.datetime import (
    floor_to_day,
    format_ymd_hms,
    parse_dmy_hm,
    parse_ymd_hms,
)
from cupstats.functions.logic import (
    case_when,
    if_else,
    strict_count_if,
    strict_sum,
    strict_sum_over,
)
from cupstats.functions.numeric import format_percent, ratio
from cupstats.functions.text import (
    blank_to_null,
    concat_na,
    concat_strict,
    format_template,
    regex_capture,
    remove_paren_suffix,
    starts_with,
    text_before_win,
    title_case,
    to_number,
)

__all__ = [
    "blank_to_null", "case_when", "concat_na", "concat_strict", "floor_to_day",
    "format_percent", "format_template", "format_ymd_hms", "if_else",
    "parse_dmy_hm", "parse_ymd_hms", "ratio", "regex_capture",
    "remove_paren_suffix", "starts_with", "strict_count_if", "strict_sum",
    "strict_sum_over", "text_before_win", "title_case", "to_number",
]
