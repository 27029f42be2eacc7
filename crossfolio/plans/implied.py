"""Implied wealth and demand-implied exchange rates.

Per investor-year, the predicted inside shares imply a wealth:
pred_wealth = base / (1 - sum of predicted shares). Per issuer-year, the
actual rate is scaled by predicted over actual demand from named investors:
pred_fx = mean(fx) / demand * pred_demand. Both are closed-form window sums
over the share panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossfolio.functions.numeric import safe_div
from crossfolio.plans.panel import OTHER

IMPLIED_WEALTH_COLUMNS = [
    "investor",
    "issuer",
    "year",
    "holding",
    "fx",
    "base",
    "pred_share",
    "pred_inside_share",
    "pred_outside_share",
    "pred_wealth",
    "pred_holding",
]
IMPLIED_FX_COLUMNS = ["investor", "issuer", "year", "holding", "fx", "pred_holding", "demand", "pred_demand", "pred_fx"]
SUMMARY_COLUMNS = ["issuer", "year", "fx", "pred_fx", "demand", "pred_demand"]
CURRENCY_SUMMARY_COLUMNS = ["currency", "year", "n_issuers", "fx", "pred_fx", "demand", "pred_demand"]


def implied_wealth(predicted: DataFrame) -> DataFrame:
    """Each row with its investor-year's implied wealth and its implied holding."""
    w = Window.partitionBy("investor", "year")
    step = predicted.select(
        *IMPLIED_WEALTH_COLUMNS[:7],
        F.coalesce(F.sum("pred_share").over(w), F.lit(0.0)).alias("pred_inside_share"),
    )
    step = step.select(
        "*",
        F.when(F.lit(1.0) - F.col("pred_inside_share") >= 0, F.lit(1.0) - F.col("pred_inside_share")).alias(
            "pred_outside_share"
        ),
    )
    step = step.select("*", safe_div("base", "pred_outside_share").alias("pred_wealth"))
    return step.select("*", (F.col("pred_wealth") * F.col("pred_share")).alias("pred_holding")).select(
        *IMPLIED_WEALTH_COLUMNS
    )


def _issuer_year_aggregates(other: str, window=None):
    """demand, pred_demand and the guarded mean rate, as aggregates or over ``window``."""

    def agg(expr):
        return expr.over(window) if window is not None else expr

    oth = F.coalesce(agg(F.sum(F.when(F.col("investor") == other, F.col("holding")))), F.lit(0.0))
    demand = F.coalesce(agg(F.sum("holding")), F.lit(0.0)) - oth
    pred_demand = F.coalesce(agg(F.sum("pred_holding")), F.lit(0.0))
    fx_mean = F.when(agg(F.count("fx")) == agg(F.count(F.lit(1))), agg(F.avg("fx")))
    return demand, pred_demand, fx_mean


def _pred_fx():
    return F.when(
        (F.col("demand") != 0) & F.col("_fx_mean").isNotNull(),
        safe_div(F.col("_fx_mean"), F.col("demand")) * F.col("pred_demand"),
    )


def implied_fx(wealth: DataFrame, other: str = OTHER) -> DataFrame:
    """Each implied-wealth row with its issuer-year's demand, predicted demand and rate."""
    w = Window.partitionBy("issuer", "year")
    demand, pred_demand, fx_mean = _issuer_year_aggregates(other, w)
    step = wealth.select(
        "investor",
        "issuer",
        "year",
        "holding",
        "fx",
        "pred_holding",
        demand.alias("demand"),
        pred_demand.alias("pred_demand"),
        fx_mean.alias("_fx_mean"),
    )
    return step.select(*IMPLIED_FX_COLUMNS[:-1], _pred_fx().alias("pred_fx"))


def implied_fx_summary(wealth: DataFrame, other: str = OTHER) -> DataFrame:
    """One row per issuer-year: mean rate, implied rate, demand and predicted demand."""
    demand, pred_demand, fx_mean = _issuer_year_aggregates(other)
    agg = wealth.groupBy("issuer", "year").agg(
        demand.alias("demand"), pred_demand.alias("pred_demand"), fx_mean.alias("_fx_mean")
    )
    return agg.select("issuer", "year", F.col("_fx_mean").alias("fx"), _pred_fx().alias("pred_fx"), "demand", "pred_demand")


def implied_fx_by_currency(summary: DataFrame, currencies: DataFrame) -> DataFrame:
    """One row per currency and year: the rate implied by demand for every issuer using it.

    Several countries share a currency (EUR, USD, XOF and others), so a rate
    per issuer answers a question the currency market never asks. Here the
    year-end rate is scaled by predicted over actual demand summed over the
    issuers using the currency. ``summary`` is the issuer-year table of
    :func:`implied_fx_summary` and ``currencies`` gives (issuer, year,
    currency) rows, such as those of the share panel. Both sides have at most
    issuers times years rows (times currencies per issuer) whatever the
    survey's size, so the join is a small one that adaptive execution
    broadcasts from measured sizes. An issuer listed under two currencies
    counts in both; issuers with no currency (such as ``OTH``) are left out.
    """
    users = currencies.where(F.col("currency").isNotNull()).select("issuer", "year", "currency").distinct()
    agg = (
        summary.join(users, ["issuer", "year"])
        .groupBy("currency", "year")
        .agg(
            F.count(F.lit(1)).alias("n_issuers"),
            F.when(F.count("fx") == F.count(F.lit(1)), F.avg("fx")).alias("_fx_mean"),
            F.sum("demand").alias("demand"),
            F.sum("pred_demand").alias("pred_demand"),
        )
    )
    return agg.select(
        "currency", "year", "n_issuers", F.col("_fx_mean").alias("fx"), _pred_fx().alias("pred_fx"), "demand", "pred_demand"
    )


def overweight_investor_years(wealth: DataFrame, shares: DataFrame) -> DataFrame:
    """Investor-years whose predicted inside shares sum above 1."""
    over = wealth.where(F.col("pred_inside_share") > 1).select("investor", "year", "pred_inside_share").distinct()
    nonbase = shares.select("investor", "year", "nonbase_share").distinct()
    return over.join(nonbase, ["investor", "year"], "left").select("investor", "year", "pred_inside_share", "nonbase_share")


def wealth_prediction_error(wealth: DataFrame, shares: DataFrame) -> DataFrame:
    """Per investor-year: actual wealth, implied wealth and their relative difference."""
    implied = wealth.select("investor", "year", "pred_wealth").distinct()
    actual = shares.select("investor", "year", "wealth").distinct()
    return implied.join(actual, ["investor", "year"], "left").select(
        "investor",
        "year",
        "wealth",
        "pred_wealth",
        F.when(F.col("pred_wealth").isNotNull(), safe_div(F.col("wealth") - F.col("pred_wealth"), F.col("wealth"))).alias(
            "wealth_error"
        ),
    )
