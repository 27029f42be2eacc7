"""Quarter index decoding: quarters counted from 1960 Q1 = 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quarter_year(q: Column | str) -> Column:
    """Calendar year of a quarter index: 1960 + floor(q / 4)."""
    q = F.col(q) if isinstance(q, str) else q
    return (F.lit(1960) + F.floor(q / F.lit(4.0))).cast("int")


def quarter_of_year(q: Column | str) -> Column:
    """Quarter within the year, 1 to 4; negative indexes count back from 1960 Q1."""
    q = F.col(q) if isinstance(q, str) else q
    return (F.pmod(q, F.lit(4.0)) + F.lit(1)).cast("int")
