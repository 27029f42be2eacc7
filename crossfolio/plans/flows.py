"""Holdings between all resolved countries: valuation effects and mirror checks.

Both jobs sum the survey's year columns per pair of countries before they turn
years into rows, so the one large shuffle carries a row per pair and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossfolio.functions.numeric import nan_to_null, parse_number, safe_div
from crossfolio.operators.reshape import period_columns, unpivot_periods
from crossfolio.plans.covariates import fx_quarter_calendar
from crossfolio.plans.ingest import with_both_iso3
from crossfolio.plans.panel import DEBT_INDICATOR

# Survey indicator code: total debt-security liabilities, derived for the issuers, in US dollars.
LIABILITY_INDICATOR = "I_L_D_T_T_BP6_USD"


def pair_holdings(survey: DataFrame, crosswalk: DataFrame, indicators: list[str], crosswalk_rows: int | None = None) -> DataFrame:
    """Total holdings per indicator, reporting country, counterpart and year.

    All years and sectors' totals; rows with an unresolved country are left out.
    """
    rows = survey.where(
        (F.col("attribute") == "Value")
        & F.col("indicator_code").isin(indicators)
        & (F.col("sector_code") == "T")
        & (F.col("counterpart_sector_code") == "T")
    )
    keys = ["indicator_code", "country_iso3", "counterpart_iso3"]
    resolved = with_both_iso3(rows, crosswalk, crosswalk_rows).dropna(subset=keys)
    sums = resolved.groupBy(*keys).agg(*[F.sum(parse_number(c)).alias(c) for c in period_columns(rows, "x")])
    return unpivot_periods(sums, keys, "x", "year", "holding").where(F.col("holding").isNotNull())


def mirror_holdings(pairs: DataFrame) -> DataFrame:
    """Reported debt assets beside the liabilities derived for the issuers.

    ``pairs`` holds :func:`pair_holdings` of both indicators. The issuer is the
    counterpart of an asset and the reporter of a liability. A side without
    rows is NULL, and ``status`` says which sides have any.
    """
    is_asset = F.col("indicator_code") == DEBT_INDICATOR
    sides = pairs.select(
        F.when(is_asset, F.col("country_iso3")).otherwise(F.col("counterpart_iso3")).alias("investor"),
        F.when(is_asset, F.col("counterpart_iso3")).otherwise(F.col("country_iso3")).alias("issuer"),
        "year",
        F.when(is_asset, F.col("holding")).alias("assets"),
        F.when(~is_asset, F.col("holding")).alias("liabilities"),
    )
    both = sides.groupBy("investor", "issuer", "year").agg(
        F.sum("assets").alias("assets"), F.sum("liabilities").alias("liabilities")
    )
    status = (
        F.when(F.col("liabilities").isNull(), "assets_only").when(F.col("assets").isNull(), "liabilities_only").otherwise("both")
    )
    return both.select("*", (F.col("liabilities") - F.col("assets")).alias("gap"), status.alias("status"))


def year_end_rates(rates: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """US dollars per unit at each year's end; withdrawn currencies fill what ``rates`` lacks."""
    quarters = fx_quarter_calendar(rates).withColumn("_main", F.lit(True)).union(
        fx_quarter_calendar(withdrawn).withColumn("_main", F.lit(False))
    )
    fx = safe_div(F.lit(1.0), nan_to_null("fx_per_usd"))
    return (
        quarters.where("quarter_of_year = 4")
        .groupBy(F.col("iso_currency").alias("currency"), "year")
        .agg(F.coalesce(F.max(F.when(F.col("_main"), fx)), F.max(fx)).alias("fx"))
    )


def currency_by_year(periods: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """The currency of each issuer in each year: of several, the one that came last."""
    begin = F.greatest("first_year", F.lit(first_year))
    end = F.least(F.coalesce("last_year", F.lit(last_year)), F.lit(last_year))
    return (
        periods.where(begin <= end)
        .select(F.col("iso_country_code").alias("issuer"), "iso_currency_code", "first_year", F.explode(F.sequence(begin, end)).alias("year"))
        .groupBy("issuer", "year")
        .agg(F.max(F.struct("first_year", "iso_currency_code"))["iso_currency_code"].alias("currency"))
    )


def valuation_and_flows(pairs: DataFrame, currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """Yearly changes in holdings, split into the exchange rate's effect and the rest.

    The rate of the currency that the issuer has in the year is compared with
    the same currency's rate a year before, so that adopting another currency
    is no change in value. Without both rates the split is NULL.
    """
    before = F.col("year") - 1
    earlier = rates.select("currency", (F.col("year") + 1).alias("year"), F.col("fx").alias("prev_fx"))
    fx = currencies.join(rates, ["currency", "year"], "left").join(earlier, ["currency", "year"], "left")
    by_year = Window.partitionBy("country_iso3", "counterpart_iso3").orderBy("year")
    changes = pairs.select(
        F.col("country_iso3").alias("investor"),
        F.col("counterpart_iso3").alias("issuer"),
        "year",
        "holding",
        F.when(F.lag("year").over(by_year) == before, F.lag("holding").over(by_year)).alias("prev_holding"),
    ).where(F.col("prev_holding").isNotNull())
    valuation = F.col("prev_holding") * (safe_div("fx", "prev_fx") - 1)
    return (
        changes.join(fx, ["issuer", "year"], "left")
        .select("investor", "issuer", "year", "holding", "prev_holding", "currency", "fx", "prev_fx", valuation.alias("valuation"))
        .withColumn("flow", F.col("holding") - F.col("prev_holding") - F.col("valuation"))
    )
