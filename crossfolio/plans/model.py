"""The share regression: sample, fit, inference, fitted values and predictions.

``ln_shares ~ 1 + dist + comlang + gdp + gdp_cap + investor effects + year effects``,
unweighted, with classical standard errors. The fit reads the share panel in
a few aggregation passes (see :mod:`crossfolio.operators.regression`); scoring
is one column expression, so predictions never need a join back to the panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossfolio.operators.holdout import holdout_errors
from crossfolio.operators.instruments import instrumented_fit
from crossfolio.operators.poisson import fit_poisson
from crossfolio.operators.quantiles import approx_quantiles, exact_quantiles
from crossfolio.operators.regression import (
    COEFFICIENT_SCHEMA,
    INTERCEPT,
    OlsFit,
    clustered_inference,
    fit_fixed_effects,
    fit_fixed_effects_by,
)
from crossfolio.operators.reshape import dummy_encode
from crossfolio.session import materialize

TARGET = "ln_shares"
REGRESSORS = ["dist", "comlang", "gdp", "gdp_cap"]
EFFECTS = ["investor", "year"]
# The gravity specification with issuer effects as well: each issuer's fixed
# attraction is absorbed, and the pair covariates are identified within issuers.
EFFECTS_WITH_ISSUER = ["investor", "year", "issuer"]
KEYS = ["investor", "issuer", "year"]
# How far back the GDP lies that stands in for today's.
YEARS_BEFORE = 2
QUANTILE_PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]

FIT_STATS_SCHEMA = T.StructType(
    [
        T.StructField("n_obs", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("df_residual", T.LongType()),
        T.StructField("sigma", T.DoubleType()),
        T.StructField("r_squared", T.DoubleType()),
        T.StructField("adj_r_squared", T.DoubleType()),
        T.StructField("f_statistic", T.DoubleType()),
        T.StructField("f_p_value", T.DoubleType()),
        T.StructField("resid_min", T.DoubleType()),
        T.StructField("resid_q1", T.DoubleType()),
        T.StructField("resid_median", T.DoubleType()),
        T.StructField("resid_q3", T.DoubleType()),
        T.StructField("resid_max", T.DoubleType()),
    ]
)


def in_sample() -> Column:
    """A finite log ratio with complete regressors and keys; the rate plays no part."""
    return (F.col("share_status") == "ok") & _complete([TARGET] + REGRESSORS)


def _complete(numbers: list[str]) -> Column:
    """Finite ``numbers`` and keys that are not null."""
    cond = F.lit(True)
    for c in numbers + KEYS:
        cond = cond & F.col(c).isNotNull()
    for c in numbers:
        cond = cond & (F.abs(c) < float("inf"))  # NaN counts as larger
    return cond


def estimation_sample(shares: DataFrame) -> DataFrame:
    """The rows the share regression is fitted on."""
    return shares.where(in_sample()).select(*KEYS, TARGET, *REGRESSORS)


def investor_year_dummies(shares: DataFrame) -> DataFrame:
    """The share table with a 0/1 column per investor level and per year level.

    Levels are collected from the table: there is one per investor of the
    study (plus OTH) and one per year, never one per row.
    """
    levels = shares.select(*EFFECTS).distinct().collect()
    out = shares
    for e in EFFECTS:
        out = dummy_encode(out, e, sorted({r[e] for r in levels if r[e] is not None}))
    return out


def fit_share_regression(shares: DataFrame, effects: list[str] = EFFECTS) -> OlsFit:
    """Fits the share regression; effect levels are those of the whole share table."""
    return fit_fixed_effects(shares, TARGET, REGRESSORS, effects, in_sample())


BY_YEAR_SCHEMA = T.StructType(
    [T.StructField("year", T.IntegerType())]
    + list(COEFFICIENT_SCHEMA.fields)
    + [T.StructField("n_obs", T.LongType()), T.StructField("rank", T.IntegerType())]
)


def share_regression_by_year(spark: SparkSession, shares: DataFrame) -> DataFrame:
    """The share regression fitted within each year, with investor effects.

    One row per year and core term (intercept and the pair covariates), to
    follow how the distance and size elasticities move over time. All fits
    come from one aggregation of moments per investor-year cell.
    """
    fits = fit_fixed_effects_by(shares, TARGET, REGRESSORS, ["investor"], in_sample(), "year")
    rows = []
    for year, fit in fits.items():
        for term in [INTERCEPT] + REGRESSORS:
            rows.append(
                (int(year), term, fit.estimate[term], fit.std_error[term], fit.t_value[term], fit.p_value[term],
                 fit.n_obs, fit.rank)
            )
    return spark.createDataFrame(rows, BY_YEAR_SCHEMA)


def poisson_share_regression(spark: SparkSession, shares: DataFrame) -> DataFrame:
    """The share model fitted in levels by Poisson pseudo-likelihood, which keeps zero holdings.

    The target is the share over the base share. Standard errors are robust to
    any variance of it.
    """
    levels = shares.withColumn("share_ratio", F.try_divide("share", "base_share"))
    in_levels = F.col("share_status").isin("ok", "neg_inf") & _complete(["share_ratio"] + REGRESSORS)
    rows = fit_poisson(levels, "share_ratio", REGRESSORS, EFFECTS, in_levels)
    return spark.createDataFrame(rows, "term string, estimate double, std_error double")


def instrumented_share_regression(
    spark: SparkSession, shares: DataFrame, gravity: DataFrame, years_before: int = YEARS_BEFORE
) -> DataFrame:
    """The share regression with the issuer's GDP instrumented by its GDP some years before.

    Demand for an issuer's debt moves its exchange rate and with it its GDP in dollars,
    so part of the plain estimate runs from holdings to GDP. Earlier GDP can't
    respond to today's holdings. ``gravity`` has to reach back ``years_before`` years
    more than ``shares``; rows without an earlier GDP are left out.
    """
    instruments = {"gdp": "gdp_before", "gdp_cap": "gdp_cap_before"}
    earlier = gravity.select(
        "investor", "issuer", (F.col("year") + years_before).alias("year"), *[F.col(c).alias(i) for c, i in instruments.items()]
    )
    panel = materialize(shares.join(earlier, KEYS, "left"))
    sample = in_sample() & _complete(list(instruments.values()))
    return instrumented_fit(spark, panel, TARGET, REGRESSORS, instruments, EFFECTS, sample)


def issuer_holdout_errors(shares: DataFrame, fit: OlsFit) -> DataFrame:
    """How well the share regression predicts each issuer when fitted on all others."""
    return holdout_errors(shares, fit, in_sample(), "issuer")


def clustered_coefficients(spark: SparkSession, shares: DataFrame, fit: OlsFit, cluster: str = "investor") -> DataFrame:
    """Term inference with standard errors clustered by ``cluster`` (investor by default).

    An investor's rows share unobserved shocks across issuers and years, which
    the classical standard errors take as independent.
    """
    return clustered_inference(spark, shares, fit, in_sample(), cluster)


def fitted_log_shares(shares: DataFrame, fit: OlsFit) -> DataFrame:
    """Sample rows with the fitted log ratio and the residual."""
    pred = fit.predict()
    return estimation_sample(shares).select(
        *KEYS, TARGET, pred.alias("pred_ln_shares"), (F.col(TARGET) - pred).alias("resid")
    )


def score(shares: DataFrame, fit: OlsFit, prefix: str = "") -> DataFrame:
    """Adds ``pred_ln_shares`` (NULL outside the sample) and ``pred_share``."""
    pred_ln = F.when(in_sample(), fit.predict())
    return shares.select(
        "*",
        pred_ln.alias(f"{prefix}pred_ln_shares"),
    ).select("*", (F.exp(F.col(f"{prefix}pred_ln_shares")) * F.col("base_share")).alias(f"{prefix}pred_share"))


PREDICTED_COLUMNS = [
    "investor",
    "issuer",
    "year",
    "holding",
    "fx",
    "wealth",
    "base",
    "share",
    "base_share",
    "nonbase_share",
    "ln_shares",
    "share_status",
    "pred_ln_shares",
    "pred_share",
]


def predicted_shares(shares: DataFrame, fit: OlsFit) -> DataFrame:
    """The share panel with predicted log ratios and predicted shares."""
    return score(shares, fit).select(*PREDICTED_COLUMNS)


def residuals(shares: DataFrame, fit: OlsFit) -> DataFrame:
    return fitted_log_shares(shares, fit).select("resid")


def fit_stats(spark: SparkSession, shares: DataFrame, fit: OlsFit) -> DataFrame:
    """One row: sample size, rank, sigma, R squared, F test, residual five numbers."""
    q = exact_quantiles(residuals(shares, fit), "resid", QUANTILE_PROBS)
    s = fit.summary()
    row = (
        s["n_obs"],
        s["rank"],
        s["df_residual"],
        s["sigma"],
        s["r_squared"],
        s["adj_r_squared"],
        s["f_statistic"],
        s["f_p_value"],
        *[q[p] for p in QUANTILE_PROBS],
    )
    return spark.createDataFrame([row], FIT_STATS_SCHEMA)


def residual_quantiles(spark: SparkSession, shares: DataFrame, fit: OlsFit) -> DataFrame:
    """Sketch quantiles of the residuals (rank error at most 1/10000 of n)."""
    q = approx_quantiles(residuals(shares, fit), "resid", QUANTILE_PROBS)
    return spark.createDataFrame([(p, q[p]) for p in QUANTILE_PROBS], "p double, residual double")
