"""Numeric rules: one missing value, and no error on bad arithmetic.

Spark runs with ANSI mode on, where division by zero raises. The panel treats
every undefined number (division by zero, log of a non-positive value, text
that is not a number) as NULL instead, so these helpers wrap the built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number cell of the survey after trimming white space: optional sign,
# digits with an optional point before, between or after them, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# White space trimmed from both ends of a cell.
_WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.try_divide(_col(num), _col(den))


def safe_ln(c: Column | str) -> Column:
    """Natural log, NULL for zero, negative or NULL input."""
    c = _col(c)
    return F.when(c > 0, F.ln(c))


def trimmed(c: Column | str) -> Column:
    """Removes leading and trailing white space (spaces, tabs, newlines)."""
    return F.btrim(_col(c), F.lit(_WHITE_SPACE))


def is_number_text(c: Column | str) -> Column:
    """True when the text is a plain or exponent-notation number of finite size."""
    t = trimmed(c)
    return t.isNotNull() & t.rlike(NUMBER_PATTERN) & (F.abs(t.try_cast("double")) < float("inf"))


def parse_number(c: Column | str) -> Column:
    """The number a text cell holds, NULL for anything else (C, -, n.a., blank).

    A number too large for a double is NULL as well. The pattern stands in the
    expression once, so that a filter, where Spark shares no work between
    equal parts, matches it once per cell.
    """
    return F.when(is_number_text(c), trimmed(c).try_cast("double"))


def sum_or_zero(c: Column | str) -> Column:
    """Sum that skips NULLs and is 0 over none (an aggregate expression)."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))
