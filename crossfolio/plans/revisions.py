"""Bilateral holdings kept up to date with revised survey releases.

Each release has a table of its own with the sums per investor, issuer and year.
The next release's table is the previous one's plus signed sums over the
survey rows that differ, so unchanged rows are neither parsed nor summed again. Sums
are decimal numbers, from which a withdrawn amount can be taken without a trace, with
a count of the amounts behind them. A release's table is only ever built as a
whole, so applying it again, or after a stop part way, changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfolio.functions.numeric import parse_number, trimmed
from crossfolio.operators.lookups import bucket_by_membership
from crossfolio.operators.reshape import period_columns, unpivot_periods
from crossfolio.plans.groups import members
from crossfolio.plans.ingest import with_both_iso3
from crossfolio.plans.panel import DEBT_INDICATOR, FIRST_YEAR, LAST_YEAR, OTHER, holdings_filter
from crossfolio.session import materialize
from crossfolio.sources.sink import read_built, write_table

KEYS = ["investor", "issuer", "year"]
_IDS = ["country_code", "country_name", "counterpart_country_code", "counterpart_country_name"]
#: Amounts are summed to a millionth; what lies outside a decimal's range is summed as a double.
_AMOUNT = "decimal(38,6)"


def analysed_rows(survey: DataFrame, indicator: str = DEBT_INDICATOR) -> DataFrame:
    """The survey rows and columns that bilateral holdings come from."""
    rows = survey.where((F.col("attribute") == "Value") & holdings_filter(indicator))
    return rows.select(*_IDS, *period_columns(rows, "x", range(FIRST_YEAR, LAST_YEAR + 1)))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows whose number differs between two releases, with ``copies`` added (or, below 0, withdrawn).

    A year column that a release lacks counts as empty there.
    """
    both = after.withColumn("copies", F.lit(1)).unionByName(before.withColumn("copies", F.lit(-1)), allowMissingColumns=True)
    return both.groupBy(*[c for c in both.columns if c != "copies"]).agg(F.sum("copies").alias("copies")).where("copies != 0")


def signed_sums(rows: DataFrame, crosswalk: DataFrame, groups: DataFrame, crosswalk_rows: int | None = None, group_rows: int | None = None) -> DataFrame:
    """Sums of amounts per investor, issuer and year: ``amount``, ``rest`` and the number of ``cells``.

    ``rows`` has ``copies``, how often each row counts; other rules are those of the
    bilateral holdings.
    """
    kept = with_both_iso3(rows, crosswalk, crosswalk_rows).where(F.col("counterpart_iso3").isNotNull())
    kept = bucket_by_membership(kept, "country_iso3", members(groups, "investor"), "iso3", "investor", OTHER, group_rows)
    kept = bucket_by_membership(kept, "counterpart_iso3", members(groups, "issuer"), "iso3", "issuer", OTHER, group_rows)
    cells = unpivot_periods(kept, ["investor", "issuer", "copies"], "x", "year", "cell")
    number = parse_number("cell")
    exact = F.when(F.abs(number) < 1e24, trimmed("cell").try_cast(_AMOUNT))
    parsed = cells.select(*KEYS, "copies", number.alias("number"), exact.alias("exact")).where("number is not null")
    rest = F.col("number") - F.coalesce(F.col("exact").cast("double"), F.lit(0.0))
    return parsed.groupBy(*KEYS).agg(
        F.sum((F.coalesce("exact", F.lit(0)) * F.col("copies")).cast(_AMOUNT)).cast(_AMOUNT).alias("amount"),
        F.sum(rest * F.col("copies")).alias("rest"),
        F.sum("copies").alias("cells"),
    )


def updated(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored sums with signed sums added; keys without amounts left disappear."""
    both = stored.unionByName(changes).groupBy(*KEYS)
    sums = both.agg(F.sum("amount").cast(_AMOUNT).alias("amount"), F.sum("rest").alias("rest"), F.sum("cells").alias("cells"))
    return sums.where("cells > 0")


def holdings_of(sums: DataFrame) -> DataFrame:
    """The bilateral holdings behind stored sums."""
    return sums.select(*KEYS, (F.col("amount").cast("double") + F.col("rest")).alias("holding"))


def release_name(rows: DataFrame) -> str:
    """A name that tells releases apart by their rows, in any order."""
    row = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{row[0]}-{int(row[1] or 0) % (1 << 64):016x}"


def built_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, or what ``make`` gives, written there, if no complete one exists."""
    try:
        return read_built(spark, path)
    except FileNotFoundError:
        return write_table(make(), path)


def apply_revision(
    store: str, before: DataFrame, after: DataFrame, crosswalk: DataFrame, groups: DataFrame, crosswalk_rows: int | None = None, group_rows: int | None = None
) -> DataFrame:
    """Holdings before and after a revision, per investor, issuer and year.

    ``before`` and ``after`` are survey releases. The table of the first is taken from the
    folder ``store``, or built there, and that of the second derived from it by the changed
    rows alone. ``first_holding`` or ``holding`` is NULL where its release has no amount.
    Other country groups or another crosswalk need another folder. The analysed rows, a
    small part of a survey, are written once, as their name, sums and changes each read them.
    """
    spark = before.sparkSession
    first, second = materialize(analysed_rows(before)), materialize(analysed_rows(after))
    sums = lambda rows: signed_sums(rows, crosswalk, groups, crosswalk_rows, group_rows)
    stored = built_once(spark, f"{store}/{release_name(first)}", lambda: sums(first.withColumn("copies", F.lit(1))))
    revised = built_once(spark, f"{store}/{release_name(second)}", lambda: updated(stored, sums(changed_rows(first, second))))
    return holdings_of(stored).withColumnRenamed("holding", "first_holding").join(holdings_of(revised), KEYS, "full")
