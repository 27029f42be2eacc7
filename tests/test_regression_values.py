"""The regression against published figures, and predictions against brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crossfolio import queries as Q
from crossfolio.operators.regression import fit_fixed_effects
from tests import bruteforce as B
from tests.compare import assert_frames_match

# Speeds and stopping distances of cars in the 1920s, a common textbook example.
SPEED = [4, 4, 7, 7, 8, 9, 10, 10, 10, 11, 11, 12, 12, 12, 12, 13, 13, 13, 13, 14, 14, 14, 14, 15, 15,
         15, 16, 16, 17, 17, 17, 18, 18, 18, 18, 19, 19, 19, 20, 20, 20, 20, 20, 22, 23, 24, 24, 24, 24, 25]
DISTANCE = [2, 10, 4, 22, 16, 10, 18, 26, 34, 17, 28, 14, 20, 24, 28, 26, 34, 34, 46, 26, 36, 60, 80, 20, 26,
            54, 32, 40, 32, 40, 50, 42, 56, 76, 84, 36, 46, 68, 32, 48, 52, 56, 64, 66, 54, 70, 92, 93, 120, 85]


def test_inference_equals_published_figures(spark):
    rows = [(float(s), float(d), "all") for s, d in zip(SPEED, DISTANCE)]
    cars = spark.createDataFrame(rows, "speed double, distance double, kind string")
    fit = fit_fixed_effects(cars, "distance", ["speed"], ["kind"], F.lit(True))
    found = {t: (fit.estimate[t], fit.std_error[t], fit.t_value[t], fit.p_value[t]) for t in ("(Intercept)", "speed")}
    assert found["(Intercept)"] == pytest.approx((-17.5791, 6.7584, -2.601, 0.0123), rel=3e-3)
    assert found["speed"] == pytest.approx((3.9324, 0.4155, 9.464, 1.49e-12), rel=3e-3)
    s = fit.summary()
    assert (s["sigma"], s["r_squared"], s["adj_r_squared"]) == pytest.approx((15.38, 0.6511, 0.6438), rel=1e-3)
    assert (s["f_statistic"], s["f_p_value"], s["df_residual"]) == pytest.approx((89.57, 1.49e-12, 48), rel=3e-3)


def test_predictions_and_rate_series(spark, tiny_root):
    s = B.shares(B.panel(B.load(tiny_root)))
    wealth = B.implied(s, B.ols(s))
    keys = ["investor", "issuer", "year"]
    assert_frames_match(Q.predicted_shares(spark, tiny_root), wealth, keys, [*keys, "holding", "share", "pred_ln_shares", "pred_share"], rel=1e-6)
    summary = B.fx_summary(wealth)
    rows = wealth.drop(columns="fx").merge(summary.drop(columns="fx"), on=["issuer", "year"])
    assert_frames_match(Q.implied_fx(spark, tiny_root), rows, keys, [*keys, "pred_holding", "demand", "pred_demand", "pred_fx"], rel=1e-6, abs_tol=1e-5)
    own = summary[summary.issuer == "DEU"]
    own = own.assign(inv_pred_fx=[1 / v if v else None for v in own.pred_fx])
    assert_frames_match(Q.report_fx_series(spark, tiny_root, issuer="DEU"), own, ["year"], ["year", "fx", "pred_fx", "inv_pred_fx"], rel=1e-6)
