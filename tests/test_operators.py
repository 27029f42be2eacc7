"""Unit tests of the operators and column functions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crossfolio.functions.names import clean_names
from crossfolio.operators.distributions import betainc, f_upper, t_two_sided
from crossfolio.operators.lookups import bucket_by_membership, overlay, resolve_names
from crossfolio.operators.quantiles import approx_quantiles, exact_quantiles
from crossfolio.operators.regression import INTERCEPT, fit_fixed_effects, fit_fixed_effects_by
from crossfolio.operators.reshape import dummy_encode, unpivot_periods


def test_clean_names():
    raw = ["Country Name", "2002", "country_name", "Counterpart  Sector-Code", "x2002", "Año (%)", "_a_"]
    assert clean_names(raw) == ["country_name", "x2002", "country_name_2", "counterpart_sector_code", "x2002_2",
                                "año", "a"]


def test_distributions_known_values():
    # Closed forms: t with 1 and 2 degrees of freedom, F with 2 numerator degrees.
    for t in (0.3, 2.0, 7.5):
        assert t_two_sided(t, 1) == pytest.approx(1 - 2 / math.pi * math.atan(t), rel=1e-10)
        assert t_two_sided(t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-10)
    assert t_two_sided(0.0, 5) == pytest.approx(1.0)
    assert f_upper(3.0, 2, 20) == pytest.approx(1.3 ** -10, rel=1e-10)
    # For integer a, b: I_x(a, b) = sum over j >= a of C(a+b-1, j) x^j (1-x)^(a+b-1-j).
    x = 0.4
    binomial = sum(math.comb(4, j) * x**j * (1 - x) ** (4 - j) for j in range(2, 5))
    assert betainc(2.0, 3.0, x) == pytest.approx(binomial, rel=1e-10)
    assert t_two_sided(40.0, 100) < 1e-60


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(size=2001), np.full(300, 0.5), [None] * 5])
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double").repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, "v", probs, accuracy=100)
    clean = np.array([v for v in values if v is not None], dtype=float)
    expected = np.quantile(clean, probs)
    assert np.allclose([got[p] for p in probs], expected, rtol=0, atol=1e-12)
    approx = approx_quantiles(df, "v", probs)
    assert approx[0.0] == clean.min() and approx[1.0] == clean.max()


def test_exact_quantiles_small_and_empty(spark):
    df = spark.createDataFrame([(3.0,), (1.0,)], "v double")
    got = exact_quantiles(df, "v", [0.0, 0.5, 1.0])
    assert got == {0.0: 1.0, 0.5: 2.0, 1.0: 3.0}
    empty = spark.createDataFrame([], "v double")
    assert exact_quantiles(empty, "v", [0.5]) == {0.5: None}


def test_ols_matches_dense_least_squares(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        g = f"g{i % 5}"
        t = 2000 + (i % 4)
        x1 = rng.normal(3.0, 1.0)
        x2 = rng.normal(25.0, 2.0)
        const = 1.0  # constant regressor: aliased with the intercept
        y = 0.5 + 1.5 * x1 - 0.2 * x2 + {"g0": 0, "g1": 1, "g2": -1, "g3": 0.5, "g4": 2}[g] + 0.1 * (t - 2000)
        y += rng.normal(0, 0.3)
        rows.append((g, t, x1, x2, const, y, True))
    rows.append(("g9", 2003, 1.0, 1.0, 1.0, 0.0, False))  # a level outside the sample
    df = spark.createDataFrame(rows, "g string, t int, x1 double, x2 double, c double, y double, keep boolean")
    fit = fit_fixed_effects(df, "y", ["x1", "x2", "c"], ["g", "t"], F.col("keep"))
    assert fit.estimate["c"] is None and fit.estimate["g_g9"] is None
    assert fit.estimate["g_g4"] is None and fit.estimate["t_2003"] is None
    sample = [r for r in rows if r[6]]
    levels_g = ["g0", "g1", "g2", "g3"]
    levels_t = [2000, 2001, 2002]
    x = np.array([[1.0, r[2], r[3]] + [float(r[0] == lv) for lv in levels_g] + [float(r[1] == lv) for lv in levels_t]
                  for r in sample])
    y = np.array([r[5] for r in sample])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    names = [INTERCEPT, "x1", "x2"] + [f"g_{lv}" for lv in levels_g] + [f"t_{lv}" for lv in levels_t]
    for name, b in zip(names, beta):
        assert fit.estimate[name] == pytest.approx(b, rel=1e-8, abs=1e-10)
    resid = y - x @ beta
    sigma2 = resid @ resid / (len(y) - len(beta))
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(x.T @ x)))
    for name, s in zip(names, se):
        assert fit.std_error[name] == pytest.approx(s, rel=1e-7)
    assert fit.rank == len(beta) and fit.n_obs == len(y)
    fitted = df.where("keep").select(fit.predict().alias("p"), "y").toPandas()
    assert np.allclose(np.sort(fitted.p.values), np.sort(x @ beta))
    scored = df.where(~F.col("keep")).select(fit.predict().alias("p")).first()
    assert scored["p"] is None  # nothing was learned about a level outside the sample
    unknown = spark.createDataFrame([("zz", 2000, 1.0, 1.0, 1.0)], "g string, t int, x1 double, x2 double, c double")
    assert unknown.select(fit.predict().alias("p")).first()["p"] is None


def test_resolve_names_unicode_lookahead_and_overrides(spark):
    dictionary = spark.createDataFrame(
        [
            (1, "NLD", "Netherlands", "^netherlands(?!.*antilles)(?!.*kingdom)"),
            (2, "CUW", "Curaçao", "cura(c|ç)ao"),
            (3, "NER", "Niger", "niger"),
            (4, "NGA", "Nigeria", "nigeria"),
            (5, None, "World", None),
        ],
        "imf_code bigint, iso3 string, name string, name_pattern string",
    )
    names = spark.createDataFrame(
        [("NETHERLANDS, The",), ("Netherlands Antilles",), ("CURAÇAO",), ("Nigeria",), ("World",), ("Niger",)],
        "country string",
    )
    got = {r["country"]: (r["resolved"], r["n_matches"]) for r in
           resolve_names(names, "country", dictionary, {"Netherlands Antilles": "ANT"}).collect()}
    assert got == {
        "NETHERLANDS, The": ("NLD", 1),
        "Netherlands Antilles": ("ANT", 0),
        "CURAÇAO": ("CUW", 1),
        "Nigeria": (None, 2),
        "World": (None, 0),
        "Niger": ("NER", 1),
    }


def test_unpivot_keeps_nulls_and_bad_labels(spark):
    df = spark.createDataFrame([("a", "1", None, "3")], "k string, x2001 string, x2002 string, xtra string")
    got = sorted((tuple(r) for r in unpivot_periods(df, ["k"]).collect()), key=str)
    assert got == sorted([("a", 2001, "1"), ("a", 2002, None), ("a", None, "3")], key=str)
    only = unpivot_periods(df, ["k"], periods=[2002]).collect()
    assert [(r["year"], r["cell"]) for r in only] == [(2002, None)]


def test_dummy_encode_bucket_and_overlay(spark):
    df = spark.createDataFrame([("USA", 1.0), ("FRA", 2.0), (None, 3.0)], "c string, v double")
    d = dummy_encode(df, "c", ["FRA", "USA"]).orderBy("v").collect()
    assert [(r["c_FRA"], r["c_USA"]) for r in d] == [(0, 1), (1, 0), (0, 0)]
    members = spark.createDataFrame([("USA",), ("USA",), (None,)], "iso3 string")
    b = bucket_by_membership(df, "c", members, "iso3", "bucket").orderBy("v").collect()
    assert [r["bucket"] for r in b] == ["USA", "OTH", "OTH"]
    patch = spark.createDataFrame([("USA", 9.0), ("FRA", None)], "c string, new double")
    o = overlay(df, patch, ["c"], "v", "new").orderBy("c").collect()
    assert sorted((r["c"], r["v"]) for r in o if r["c"]) == [("FRA", 2.0), ("USA", 9.0)]
    assert math.isclose([r["v"] for r in o if r["c"] is None][0], 3.0)


def test_fits_by_group_match_separate_dense_fits(spark):
    """Groups far from the pooled mean still get their own estimates, R squared and errors."""
    rng = np.random.default_rng(11)
    rows = []
    for grp, shift in [(1, 0.0), (2, 50.0), (3, -20.0)]:
        for i in range(60):
            lvl = f"g{i % 4}"
            x = rng.normal(5.0 + shift / 10, 1.0)
            y = shift + 2.0 * x + {"g0": 0.0, "g1": 1.0, "g2": -1.0, "g3": 0.5}[lvl] + rng.normal(0, 0.3)
            rows.append((grp, lvl, x, y))
    rows.append((4, "g0", 1.0, 1.0))  # a group with one row: exactly fitted, no residual
    df = spark.createDataFrame(rows, "grp int, g string, x double, y double")
    fits = fit_fixed_effects_by(df, "y", ["x"], ["g"], F.lit(True), "grp")
    assert sorted(fits) == [1, 2, 3, 4]
    for grp in (1, 2, 3):
        part = [r for r in rows if r[0] == grp]
        levels = ["g0", "g1", "g2"]  # g3 is aliased as the last level
        x = np.array([[1.0, r[2]] + [1.0 if r[1] == lv else 0.0 for lv in levels] for r in part])
        y = np.array([r[3] for r in part])
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        resid = y - x @ beta
        r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
        fit = fits[grp]
        assert fit.n_obs == 60 and fit.rank == 5
        assert math.isclose(fit.estimate["x"], beta[1], rel_tol=1e-8)
        assert math.isclose(fit.estimate[INTERCEPT], beta[0], rel_tol=1e-8, abs_tol=1e-8)
        assert math.isclose(fit.summary()["r_squared"], r2, rel_tol=1e-8)
        assert fit.estimate["g_g3"] is None
    assert fits[4].n_obs == 1 and fits[4].std_error["x"] is None
