"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions (no Python UDFs), so they stay
inside whole-stage code generation and never raise under ANSI mode.
"""

from bidlab.functions.columns import (
    MARKET_DATE_PATTERN,
    array_mean,
    coalesce_array,
    day_type,
    fill_nulls,
    fold_to_year,
    is_offered,
    nan_to_null,
    null_doubles,
    parse_market_date,
    season,
    squared_correlation,
    unix_day_end_seconds,
)

__all__ = [
    "MARKET_DATE_PATTERN",
    "array_mean",
    "coalesce_array",
    "day_type",
    "fill_nulls",
    "fold_to_year",
    "is_offered",
    "nan_to_null",
    "null_doubles",
    "parse_market_date",
    "season",
    "squared_correlation",
    "unix_day_end_seconds",
]
