"""The tables behind the analysis charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfolio.functions.numeric import safe_div

REPORT_INVESTORS = ("USA", "DEU")
REPORT_PAIR = ("USA", "GBR")
REPORT_ISSUER = "GBR"
BILLION = 1e9


def report_share_fit(predicted: DataFrame, investors: tuple[str, ...] = REPORT_INVESTORS) -> DataFrame:
    """Actual and predicted shares for the chosen investors, all issuers."""
    return predicted.where(F.col("investor").isin(list(investors))).select(
        "investor", "issuer", "year", "share", "pred_share"
    )


def report_pair_series(predicted: DataFrame, investor: str = REPORT_PAIR[0], issuer: str = REPORT_PAIR[1]) -> DataFrame:
    """Yearly actual and predicted share of one investor in one issuer."""
    return predicted.where((F.col("investor") == investor) & (F.col("issuer") == issuer)).select(
        "year", "share", "pred_share"
    )


def report_fx_series(summary: DataFrame, issuer: str = REPORT_ISSUER) -> DataFrame:
    """Actual rate, implied rate and its reciprocal per year for one issuer."""
    return summary.where(F.col("issuer") == issuer).select(
        "year", "fx", "pred_fx", safe_div(F.lit(1.0), F.col("pred_fx")).alias("inv_pred_fx")
    )


def report_flows(inflows: DataFrame, outflows: DataFrame, scale: float = BILLION) -> DataFrame:
    """Predicted and actual flows into and out of the mover, in billions, as long rows."""

    def long(df: DataFrame, direction: str) -> DataFrame:
        scaled = df.select(
            F.lit(direction).alias("direction"),
            "year",
            (F.col("pred_holding") / F.lit(scale)).alias("Predicted"),
            (F.col("holding") / F.lit(scale)).alias("Actual"),
        )
        return scaled.unpivot(["direction", "year"], ["Predicted", "Actual"], "label", "value")

    return long(inflows, "into").unionByName(long(outflows, "out of"))
