"""Column expressions shared by the jobs.

All of them stay inside Spark's whole-stage code generation: no Python runs per
row.
"""

from crossfolio.functions.calendar import quarter_of_year, quarter_year
from crossfolio.functions.names import clean_names
from crossfolio.functions.numeric import (
    NUMBER_PATTERN,
    is_number_text,
    nan_to_null,
    parse_number,
    safe_div,
    safe_ln,
    sum_or_zero,
)

__all__ = [
    "NUMBER_PATTERN",
    "clean_names",
    "is_number_text",
    "nan_to_null",
    "parse_number",
    "quarter_of_year",
    "quarter_year",
    "safe_div",
    "safe_ln",
    "sum_or_zero",
]
