"""Column expressions shared by the operators."""

from shopvalue.functions.columns import (
    cutoff_before,
    history_filter,
    in_month_of,
    seconds_between,
    month_index,
    month_start,
    nan_to_null,
    next_month_start,
    safe_divide,
    year_month,
)

__all__ = [
    "cutoff_before",
    "history_filter",
    "in_month_of",
    "seconds_between",
    "month_index",
    "month_start",
    "nan_to_null",
    "next_month_start",
    "safe_divide",
    "year_month",
]
