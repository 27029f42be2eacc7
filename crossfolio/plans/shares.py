"""Portfolio shares per investor-year and their audits.

Per investor and year: wealth is the sum of holdings and base the sum over the
base issuers; share = holding / wealth, base_share = base / wealth and
ln_shares = ln(share / base_share). With ``base='inside'`` (the default, as
the analysis is specified) the base is the total in named issuers; with
``base='outside'`` it is the total in ``OTH``.

``share_status`` records why a log ratio is missing: 'undefined' (zero
wealth, zero base without a positive holding, or a negative ratio),
'pos_inf' (zero base, positive holding) or 'neg_inf' (zero holding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossfolio.functions.numeric import safe_div, safe_ln
from crossfolio.operators.lookups import broadcast_if_small
from crossfolio.plans.panel import OTHER

SHARE_COLUMNS = ["wealth", "base", "share", "base_share", "nonbase_share", "ln_shares", "share_status"]
SHORT_SHARE_COLUMNS = ["investor", "issuer", "year", "holding"] + SHARE_COLUMNS


def share_status():
    holding, wealth, base = F.col("holding"), F.col("wealth"), F.col("base")
    return (
        F.when(wealth == 0, F.lit("undefined"))
        .when((base == 0) & (holding > 0), F.lit("pos_inf"))
        .when(base == 0, F.lit("undefined"))
        .when(holding == 0, F.lit("neg_inf"))
        .when(safe_div(holding, base) < 0, F.lit("undefined"))
        .otherwise(F.lit("ok"))
    )


def portfolio_shares(panel: DataFrame, base: str = "inside", other: str = OTHER) -> DataFrame:
    """Every panel row with wealth, base, shares, ln_shares and share_status."""
    if base not in ("inside", "outside"):
        raise ValueError("base is 'inside' or 'outside'")
    in_base = F.col("issuer") != other if base == "inside" else F.col("issuer") == other
    per_investor_year = Window.partitionBy("investor", "year")
    totals = panel.select(
        *panel.columns,
        F.coalesce(F.sum("holding").over(per_investor_year), F.lit(0.0)).alias("wealth"),
        F.coalesce(F.sum(F.when(in_base, F.col("holding"))).over(per_investor_year), F.lit(0.0)).alias("base"),
    )
    with_shares = totals.select(
        "*",
        safe_div("holding", "wealth").alias("share"),
        safe_div("base", "wealth").alias("base_share"),
    ).select("*", (F.lit(1.0) - F.col("base_share")).alias("nonbase_share"), share_status().alias("share_status"))
    return with_shares.select(
        *panel.columns,
        "wealth",
        "base",
        "share",
        "base_share",
        "nonbase_share",
        F.when(F.col("share_status") == "ok", safe_ln(safe_div("share", "base_share"))).alias("ln_shares"),
        "share_status",
    )


def debt_equity_share_gap(debt: DataFrame, equity: DataFrame) -> DataFrame:
    """An issuer's share in an investor's equity beside its share in the debt securities.

    Both inputs are bilateral holdings. A share is of all that the investor
    holds of the class in the year; it is NULL where the class has no row.
    """
    keys = ["investor", "issuer", "year"]
    total = F.sum("holding").over(Window.partitionBy("investor", "year"))
    parts = [
        holdings.select(*keys, safe_div(F.col("holding"), total).alias(name))
        for holdings, name in ((debt, "debt_share"), (equity, "equity_share"))
    ]
    both = parts[0].join(parts[1], keys, "full")
    return both.withColumn("share_gap", F.col("equity_share") - F.col("debt_share"))


def shares_excluding(panel: DataFrame, excluded_issuers: DataFrame, base: str = "inside", other: str = OTHER) -> DataFrame:
    """Shares after removing holdings in the excluded issuers (such as tax havens)."""
    excluded = excluded_issuers.where(F.col("iso3") != other).select(F.col("iso3").alias("issuer")).distinct()
    kept = panel.join(broadcast_if_small(excluded), "issuer", "left_anti").select(*panel.columns)
    return portfolio_shares(kept, base, other)


def undefined_shares(shares: DataFrame) -> DataFrame:
    """Rows whose log share ratio is undefined; infinite ratios are not listed."""
    return shares.where(F.col("share_status") == "undefined").select(
        "investor", "issuer", "year", "holding", "wealth", "base", "share_status"
    )


def investor_year_totals(bilateral: DataFrame, other: str = OTHER) -> DataFrame:
    """Per investor-year: wealth, inside total and the number of issuer rows."""
    return bilateral.groupBy("investor", "year").agg(
        F.coalesce(F.sum("holding"), F.lit(0.0)).alias("wealth"),
        F.coalesce(F.sum(F.when(F.col("issuer") != other, F.col("holding"))), F.lit(0.0)).alias("base"),
        F.count(F.lit(1)).alias("n_issuers"),
    )
