"""The bilateral panel: holdings per investor, issuer and year, with covariates.

``bilateral_holdings`` holds the one large shuffle of the analysis. Its keys
are bucketed into the study's countries plus ``OTH`` before the aggregation,
and Spark's partial aggregation folds each task's rows per key before
anything moves, so the hot ``OTH`` keys cost no skew: every later table has
at most (investors + 1) x (issuers + 1) x years rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfolio.functions.numeric import parse_number, sum_or_zero
from crossfolio.operators.lookups import broadcast_if_small, bucket_by_membership
from crossfolio.operators.reshape import period_columns, unpivot_periods
from crossfolio.plans.groups import members
from crossfolio.plans.ingest import with_both_iso3

# Survey indicator codes: total debt-security assets and total equity assets, in US dollars.
DEBT_INDICATOR = "I_A_D_T_T_BP6_USD"
EQUITY_INDICATOR = "I_A_E_T_T_BP6_USD"
OTHER = "OTH"
FIRST_YEAR = 2002
LAST_YEAR = 2019

BILATERAL_COLUMNS = ["investor", "issuer", "year", "holding"]
PANEL_COLUMNS = BILATERAL_COLUMNS + ["dist", "comlang", "gdp", "gdp_cap", "fx", "currency"]


def holdings_filter(
    indicator: str = DEBT_INDICATOR, sector: str = "T", counterpart_sector: str = "T"
):
    """Predicates on survey identifying columns that select the analysed holdings."""
    return (
        (F.col("indicator_code") == indicator)
        & (F.col("sector_code") == sector)
        & (F.col("counterpart_sector_code") == counterpart_sector)
    )


def bilateral_holdings(
    holdings: DataFrame,
    groups: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    indicator: str = DEBT_INDICATOR,
    sector: str = "T",
    counterpart_sector: str = "T",
    other: str = OTHER,
    group_rows: int | None = None,
) -> DataFrame:
    """Total holdings per (investor, issuer, year), non-members pooled as ``other``.

    Unresolved issuers are dropped; an unresolved investor becomes ``other``.
    ``group_rows``, the row count of ``groups`` when known, bounds both member
    sets for the broadcast decision.
    """
    kept = holdings.where(
        F.col("year").between(first_year, last_year)
        & (F.col("indicator") == indicator)
        & (F.col("sector") == sector)
        & (F.col("counterpart_sector") == counterpart_sector)
        & F.col("counterpart_iso3").isNotNull()
    )
    if group_rows is None:
        group_rows = groups.count()
    kept = bucket_by_membership(
        kept, "country_iso3", members(groups, "investor"), "iso3", "investor", other, group_rows
    )
    kept = bucket_by_membership(
        kept, "counterpart_iso3", members(groups, "issuer"), "iso3", "issuer", other, group_rows
    )
    return kept.groupBy("investor", "issuer", "year").agg(sum_or_zero("holding").alias("holding"))


def bilateral_from_survey(
    survey: DataFrame,
    crosswalk: DataFrame,
    groups: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    indicator: str = DEBT_INDICATOR,
    other: str = OTHER,
    crosswalk_rows: int | None = None,
    group_rows: int | None = None,
) -> DataFrame:
    """:func:`bilateral_holdings` straight from the wide survey.

    The year columns are summed per investor and issuer first and turned into
    rows afterwards, so the joins and the shuffle carry one row per survey row,
    not one per year. A year without a number gives no row.
    """
    rows = survey.where((F.col("attribute") == "Value") & holdings_filter(indicator))
    years = period_columns(rows, "x", range(first_year, last_year + 1))
    if group_rows is None:
        group_rows = groups.count()
    kept = with_both_iso3(rows, crosswalk, crosswalk_rows).where(F.col("counterpart_iso3").isNotNull())
    kept = bucket_by_membership(
        kept, "country_iso3", members(groups, "investor"), "iso3", "investor", other, group_rows
    )
    kept = bucket_by_membership(
        kept, "counterpart_iso3", members(groups, "issuer"), "iso3", "issuer", other, group_rows
    )
    sums = kept.groupBy("investor", "issuer").agg(*[F.sum(parse_number(c)).alias(c) for c in years])
    return unpivot_periods(sums, ["investor", "issuer"], "x", "year", "holding").where(F.col("holding").isNotNull())


def merged_panel(bilateral: DataFrame, gravity: DataFrame, fx: DataFrame, fx_rows: int | None = None) -> DataFrame:
    """Bilateral holdings with pair covariates and the issuer's year-end rate.

    Both sides of the gravity join have at most countries squared times years
    rows, whatever the survey's size. The rate table (currencies times years) is broadcast
    after its size is checked.
    """
    keys = ["investor", "issuer", "year"]
    rates = broadcast_if_small(
        fx.where(F.col("issuer").isNotNull()).select("issuer", "year", "fx", "currency"), rows=fx_rows
    )
    return (
        bilateral.join(gravity, keys, "left")
        .join(rates, ["issuer", "year"], "left")
        .select(*PANEL_COLUMNS)
    )


def panel_missing_covariates(panel: DataFrame, other: str = OTHER) -> DataFrame:
    """Rows lacking gravity covariates or a rate, per year and reason."""
    no_gravity = F.col("dist").isNull() | F.col("comlang").isNull() | F.col("gdp").isNull() | F.col("gdp_cap").isNull()
    reasons = F.array_compact(
        F.array(F.when(no_gravity, F.lit("no_gravity")), F.when(F.col("fx").isNull(), F.lit("no_fx")))
    )
    is_other = (F.col("investor") == other) | (F.col("issuer") == other)
    return (
        panel.select("year", F.explode(reasons).alias("reason"), is_other.alias("_oth"))
        .groupBy("year", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("_oth").cast("bigint")).alias("n_oth"))
    )
