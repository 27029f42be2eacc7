"""Lookups against small dimension tables.

Dimensions here (the economy dictionary, country groups, the code crosswalk)
grow with the number of economies, not with the survey. They are broadcast
only after their row count is checked; above the bound the join is left to
Spark's planner, which shuffles instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    ``rows`` is a known upper bound on the row count (such as the count of the
    table ``df`` was filtered from); without it the rows are counted, which
    runs a job, so pass tables that are cheap to count.
    """
    n = rows if rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def override_expr(name: Column, overrides: dict[str, str]) -> Column:
    """The override for an exact whole name, NULL when there is none."""
    expr = None
    for key, value in overrides.items():
        expr = F.when(name == F.lit(key), F.lit(value)) if expr is None else expr.when(name == F.lit(key), F.lit(value))
    return expr if expr is not None else F.lit(None).cast("string")


def pattern_matches(
    names: DataFrame, name_col: str, dictionary: DataFrame, dictionary_rows: int | None = None
) -> DataFrame:
    """Per distinct name: ``n_matches`` distinct ISO3 codes whose pattern matches, and the
    single match ``pattern_iso3`` (NULL when none or several match).

    Patterns are case-insensitive, Unicode-aware regular expressions found
    anywhere in the name. This is a theta join, so it runs on distinct names
    only: their number is bounded by the economies, never by the survey.
    """
    patterns = broadcast_if_small(
        dictionary.where(F.col("name_pattern").isNotNull() & F.col("iso3").isNotNull()).select(
            F.col("iso3").alias("_iso3"), F.concat(F.lit("(?iu)"), F.col("name_pattern")).alias("_pattern")
        ),
        rows=dictionary_rows,
    )
    distinct_names = names.select(F.col(name_col).alias("_name")).distinct()
    hits = distinct_names.join(patterns, F.regexp_like(F.col("_name"), F.col("_pattern")), "left")
    return hits.groupBy("_name").agg(
        F.count_distinct("_iso3").alias("n_matches"),
        F.min("_iso3").alias("_first"),
    ).select(
        F.col("_name").alias(name_col),
        "n_matches",
        F.when(F.col("n_matches") == 1, F.col("_first")).alias("pattern_iso3"),
    )


def resolve_names(
    names: DataFrame,
    name_col: str,
    dictionary: DataFrame,
    overrides: dict[str, str],
    dictionary_rows: int | None = None,
) -> DataFrame:
    """Per distinct name: ``resolved`` ISO3 (override first, else the single pattern match)
    and ``n_matches``."""
    matched = pattern_matches(names, name_col, dictionary, dictionary_rows)
    return matched.select(
        name_col,
        F.coalesce(override_expr(F.col(name_col), overrides), F.col("pattern_iso3")).alias("resolved"),
        "n_matches",
    )


def bucket_by_membership(
    df: DataFrame,
    key: str,
    members: DataFrame,
    member_col: str,
    out: str,
    other: str = "OTH",
    member_rows: int | None = None,
) -> DataFrame:
    """Adds ``out``: ``key`` when it is in ``members``, else ``other`` (NULL keys too)."""
    member_set = broadcast_if_small(
        members.where(F.col(member_col).isNotNull()).select(F.col(member_col).alias("_member")).distinct(),
        rows=member_rows,
    )
    return (
        df.join(member_set, df[key] == member_set["_member"], "left")
        .withColumn(out, F.coalesce(F.col("_member"), F.lit(other)))
        .drop("_member")
    )


def overlay(df: DataFrame, patch: DataFrame, keys: list[str], column: str, patch_column: str) -> DataFrame:
    """Replaces ``column`` with ``patch_column`` wherever the patch has a non-NULL value."""
    patched = df.join(patch.select(*keys, F.col(patch_column).alias("_patch")), keys, "left")
    return patched.withColumn(column, F.coalesce(F.col("_patch"), F.col(column))).drop("_patch").select(*df.columns)
