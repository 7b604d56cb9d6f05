"""Column-level building blocks: cleansing, parsing and report arithmetic."""

from kibble.functions.cleansing import (
    blank_to_null,
    parse_decimal,
    parse_int,
    parse_mixed_date,
    trim_text,
)
from kibble.functions.reporting import (
    exact_mean_2dp,
    full_name,
    money_avg,
    money_sum,
    pearson,
    unit_sum,
)

__all__ = [
    "blank_to_null",
    "exact_mean_2dp",
    "full_name",
    "money_avg",
    "money_sum",
    "parse_decimal",
    "parse_int",
    "parse_mixed_date",
    "pearson",
    "trim_text",
    "unit_sum",
]
