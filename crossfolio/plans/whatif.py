"""Relocation what-if: give the mover country the host country's distances.

The overlay rewrites every gravity row that involves the host so that the
mover takes the host's place; pairs between the mover and the host, and the
mover's self-pair, get the host's internal distance. The mover's panel rows
are then rescored with the original model, at actual wealth, and summed into
yearly flows into and out of the mover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfolio.functions.numeric import safe_div, sum_or_zero
from crossfolio.operators.lookups import overlay
from crossfolio.operators.regression import OlsFit
from crossfolio.plans.model import in_sample
from crossfolio.plans.panel import OTHER

MOVER = "NZL"
HOST = "CHE"

WHATIF_COLUMNS = [
    "investor",
    "issuer",
    "year",
    "holding",
    "wealth",
    "base",
    "base_share",
    "dist",
    "pred_ln_shares",
    "pred_share",
    "pred_holding",
]


def host_self_distance(gravity: DataFrame, host: str = HOST) -> DataFrame:
    """One row: the host and its internal distance; fails when it has several."""
    own = gravity.where((F.col("investor") == host) & (F.col("issuer") == host))
    agg = own.agg(F.count_distinct("dist").alias("_n"), F.min("dist").alias("_d"))
    return agg.select(
        F.lit(host).alias("host"),
        F.when(
            F.col("_n") > 1,
            F.raise_error(F.lit(f"{host} has more than one internal distance")),
        )
        .otherwise(F.col("_d"))
        .cast("double")
        .alias("dist"),
    )


def relocated_distances(gravity: DataFrame, mover: str = MOVER, host: str = HOST) -> DataFrame:
    """The distance overlay: (investor, issuer, year, dist_new) for pairs of the mover."""
    self_distance = host_self_distance(gravity, host).select("dist").scalar()
    inv, iss = F.col("investor"), F.col("issuer")
    rows = gravity.where((inv == host) | (iss == host))
    between = ((inv == mover) & (iss == host)) | ((inv == host) & (iss == mover)) | ((inv == host) & (iss == host))
    new_investor = F.when((inv == host) & (iss == mover), F.lit(host)).when(inv == host, F.lit(mover)).otherwise(inv)
    new_issuer = F.when((inv == mover) & (iss == host), F.lit(host)).when(iss == host, F.lit(mover)).otherwise(iss)
    return rows.select(
        new_investor.alias("investor"),
        new_issuer.alias("issuer"),
        "year",
        F.when(between, self_distance).otherwise(F.col("dist")).alias("dist_new"),
    )


def relocate(shares: DataFrame, distances: DataFrame) -> DataFrame:
    """The share panel with dist replaced wherever the overlay has a value."""
    return overlay(shares, distances, ["investor", "issuer", "year"], "dist", "dist_new")


def involving(df: DataFrame, country: str) -> DataFrame:
    return df.where((F.col("investor") == country) | (F.col("issuer") == country))


def whatif_holdings(shares: DataFrame, distances: DataFrame, fit: OlsFit, mover: str = MOVER) -> DataFrame:
    """The mover's rows rescored with relocated distances at actual wealth.

    Every overlay row involves the mover, so the panel is cut to the mover's
    rows before the overlay join.
    """
    moved = relocate(involving(shares, mover), distances)
    pred_ln = F.when(in_sample(), fit.predict())
    scored = moved.select("*", pred_ln.alias("pred_ln_shares")).select(
        "*", (F.exp("pred_ln_shares") * F.col("base_share")).alias("pred_share")
    )
    return scored.select("*", (F.col("pred_share") * F.col("wealth")).alias("pred_holding")).select(*WHATIF_COLUMNS)


def predicted_holding(fit: OlsFit) -> Column:
    """The holding that the model predicts for a share row at actual wealth."""
    return F.exp(F.when(in_sample(), fit.predict())) * F.col("base_share") * F.col("wealth")


def whatif_vs_baseline(shares: DataFrame, distances: DataFrame, fit: OlsFit, mover: str = MOVER) -> DataFrame:
    """The mover's relocated predicted holdings beside its baseline predictions."""
    own = involving(shares, mover).select(
        "*", F.col("dist").alias("dist_old"), predicted_holding(fit).alias("base_pred_holding")
    )
    return relocate(own, distances).select(
        "investor", "issuer", "year", "holding", "dist_old", "dist", "base_pred_holding", predicted_holding(fit).alias("pred_holding")
    )


def relocation_by_mover(shares: DataFrame, gravity: DataFrame, issuers: DataFrame, fit: OlsFit, host: str = HOST) -> DataFrame:
    """Predicted inflows of every issuer in ``issuers`` before and after it moves to the host's place.

    One row per mover and year. As an issuer, a mover is as far from each
    investor as the host is, and at the host's internal distance from the host
    and from itself. So one join with the distances to the host serves all
    movers. Only rows with both predictions count.
    """
    investor, issuer = F.col("investor"), F.col("issuer")
    self_distance = host_self_distance(gravity, host).select("dist").scalar()
    to_host = gravity.where(issuer == host).select(
        investor.alias("_from"), "year", F.when(investor == host, self_distance).otherwise(F.col("dist")).alias("_moved")
    )
    movers = issuers.where(F.col("iso3") != host).select(F.col("iso3").alias("issuer")).distinct()
    before = (
        shares.join(movers, "issuer", "left_semi")
        .withColumn("base_pred_holding", predicted_holding(fit))
        .withColumn("_from", F.when(investor == issuer, F.lit(host)).otherwise(investor))
    )
    moved = F.when(investor == host, self_distance).otherwise(F.col("_moved"))
    after = (
        before.join(to_host, ["_from", "year"], "left")
        .withColumn("dist", F.coalesce(moved, F.col("dist")))
        .withColumn("pred_holding", predicted_holding(fit))
    )
    both = F.col("base_pred_holding").isNotNull() & F.col("pred_holding").isNotNull()
    sums = after.groupBy(issuer.alias("mover"), "year").agg(
        F.count(F.when(both, 1)).alias("n_rows"),
        *[F.sum(F.when(both, F.col(c))).alias(c) for c in ("base_pred_holding", "pred_holding")],
    )
    return sums.withColumn("effect", safe_div("pred_holding", "base_pred_holding") - 1)


def whatif_inflows(whatif: DataFrame, mover: str = MOVER, other: str = OTHER) -> DataFrame:
    """Per year: predicted and actual holdings in the mover by named investors."""
    return (
        whatif.where(F.col("issuer") == mover)
        .groupBy("year")
        .agg(
            sum_or_zero("pred_holding").alias("pred_holding"),
            (sum_or_zero("holding") - sum_or_zero(F.when(F.col("investor") == other, F.col("holding")))).alias("holding"),
        )
    )


def whatif_outflows(whatif: DataFrame, mover: str = MOVER, other: str = OTHER) -> DataFrame:
    """Per year: predicted and actual holdings of the mover.

    ``holding`` sums wealth minus base over rows, as the analysis is
    specified (the investor-year's OTH total once per row); ``inside_holding``
    is the plain sum over named issuers.
    """
    return (
        whatif.where(F.col("investor") == mover)
        .groupBy("year")
        .agg(
            sum_or_zero("pred_holding").alias("pred_holding"),
            (sum_or_zero("wealth") - sum_or_zero("base")).alias("holding"),
            sum_or_zero(F.when(F.col("issuer") != other, F.col("holding"))).alias("inside_holding"),
        )
    )


# DuckDB SQL stating the same overlay, with the default mover and host.

HOST_SELF_DISTANCE_SQL = """
SELECT 'CHE' AS host,
       CASE WHEN count(DISTINCT distw) > 1 THEN error('CHE has more than one internal distance')
            ELSE min(distw) / 1000.0 END AS dist
FROM gravity_pairs
WHERE year >= 2002 AND iso3_o = 'CHE' AND iso3_d = 'CHE'
"""

RELOCATED_DISTANCES_SQL = """
WITH g AS (
    SELECT year, iso3_o AS investor, iso3_d AS issuer, distw / 1000.0 AS dist
    FROM gravity_pairs
    WHERE year >= 2002 AND (iso3_o = 'CHE' OR iso3_d = 'CHE')
),
s AS (
    SELECT min(distw) / 1000.0 AS self_dist
    FROM gravity_pairs
    WHERE year >= 2002 AND iso3_o = 'CHE' AND iso3_d = 'CHE'
)
SELECT CASE WHEN investor = 'CHE' AND issuer = 'NZL' THEN 'CHE'
            WHEN investor = 'CHE' THEN 'NZL' ELSE investor END AS investor,
       CASE WHEN investor = 'NZL' AND issuer = 'CHE' THEN 'CHE'
            WHEN issuer = 'CHE' THEN 'NZL' ELSE issuer END AS issuer,
       year,
       CASE WHEN (investor, issuer) IN (('NZL', 'CHE'), ('CHE', 'NZL'), ('CHE', 'CHE'))
            THEN (SELECT self_dist FROM s) ELSE dist END AS dist_new
FROM g
"""
