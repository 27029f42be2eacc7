"""Reshaping: wide period columns to long rows, and dummy columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_columns(df: DataFrame, prefix: str = "x", periods: Iterable[int] | None = None) -> list[str]:
    """Columns whose name starts with ``prefix`` (ignoring case), in table order.

    With ``periods``, only the columns of those periods are kept, so the scan
    reads no other year column.
    """
    cols = [c for c in df.columns if c.lower().startswith(prefix.lower())]
    if periods is not None:
        wanted = {int(p) for p in periods}
        cols = [c for c in cols if c[len(prefix):].isdigit() and int(c[len(prefix):]) in wanted]
    return cols


def unpivot_periods(
    df: DataFrame,
    id_cols: list[str],
    prefix: str = "x",
    period_col: str = "year",
    value_col: str = "cell",
    periods: Iterable[int] | None = None,
) -> DataFrame:
    """One row per input row and period column: ``id_cols``, ``period_col`` (int), ``value_col``.

    The period is the column name after the prefix; a name that is not a
    whole number gives a NULL period. NULL cells are kept. Labels are mapped
    to periods by a map literal built from the column names, so no text is
    parsed per row.
    """
    cols = period_columns(df, prefix, periods)
    if not cols:
        raise ValueError(f"no column starts with {prefix!r}")
    long = df.unpivot(id_cols, cols, "_label", value_col)
    label_to_period = []
    for c in cols:
        digits = c[len(prefix):]
        period = int(digits) if digits.isdigit() and len(digits) <= 9 else None
        label_to_period += [F.lit(c), F.lit(period).cast("int")]
    return long.select(
        *id_cols,
        F.try_element_at(F.create_map(*label_to_period), F.col("_label")).alias(period_col),
        value_col,
    )


def dummy_encode(df: DataFrame, column: str, levels: list) -> DataFrame:
    """Adds a 0/1 column ``<column>_<level>`` per level and keeps ``column``."""
    return df.select(
        "*",
        *[F.col(column).eqNullSafe(F.lit(level)).cast("int").alias(f"{column}_{level}") for level in levels],
    )
