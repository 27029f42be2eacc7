"""The equity variant of the pipeline and the per-currency implied rates, against brute force."""

from __future__ import annotations

import math

import pytest

from crossfolio import queries as Q
from tests import bruteforce as B
from tests.compare import assert_frames_match


@pytest.fixture(scope="module")
def tables(spark):
    from tests.conftest import data_dir

    root = f"{data_dir()}/sf0.001"
    t = B.load(root)
    h = B.holdings(t, B.crosswalk(t))
    return {"root": root, "t": t, "h": h}


def test_bilateral_equity_holdings(spark, tables):
    exp = B.bilateral(tables["t"], tables["h"], B.EQUITY)
    assert len(exp) > 0
    cols = ["investor", "issuer", "year", "holding"]
    assert_frames_match(Q.bilateral_equity_holdings(spark, tables["root"]), exp, cols[:3], cols, rel=1e-12)


def test_equity_share_regression_coefficients(spark):
    # The smallest tables' equity sample is fitted exactly (no residual), so the
    # next scale is used: there every kept term has a standard error.
    from tests.conftest import data_dir

    root = f"{data_dir()}/sf0.01"
    t = B.load(root)
    s = B.shares(B.panel(t, B.holdings(t, B.crosswalk(t)), B.EQUITY))
    fit = B.ols(s)
    assert fit["n"] > fit["rank"] and fit["rss"] > 0
    got = {r["term"]: r for r in Q.equity_share_regression_coefficients(spark, root).collect()}
    assert set(got) == set(fit["terms"])
    for term in fit["terms"]:
        e, g = fit["estimate"][term], got[term]["estimate"]
        assert (e is None) == (g is None), term
        if e is not None:
            assert math.isclose(g, e, rel_tol=1e-6, abs_tol=1e-8), (term, g, e)
            assert math.isclose(got[term]["std_error"], fit["std_error"][term], rel_tol=1e-6), term


def test_implied_fx_by_currency(spark, tables):
    s = B.shares(B.panel(tables["t"], tables["h"]))
    summary = B.fx_summary(B.implied(s, B.ols(s)))
    exp = B.fx_by_currency(summary, tables["t"])
    assert (exp.n_issuers > 1).any(), "no shared currency to exercise"
    cols = ["currency", "year", "n_issuers", "fx", "pred_fx", "demand", "pred_demand"]
    assert_frames_match(Q.implied_fx_by_currency(spark, tables["root"]), exp, ["currency", "year"], cols, rel=1e-6,
                        abs_tol=1e-6)


def test_equity_exact_fit_has_no_standard_errors(spark, tables):
    """A sample fitted without residual keeps its estimates; standard errors are NULL, not zero."""
    s = B.shares(B.panel(tables["t"], tables["h"], B.EQUITY))
    fit = B.ols(s)
    assert fit["rss"] < 1e-12
    got = {r["term"]: r for r in Q.equity_share_regression_coefficients(spark, tables["root"]).collect()}
    for term in fit["terms"]:
        e, g = fit["estimate"][term], got[term]["estimate"]
        assert (e is None) == (g is None), term
        if e is not None:
            assert math.isclose(g, e, rel_tol=1e-6, abs_tol=1e-6), (term, g, e)
        assert got[term]["std_error"] is None, term


def test_share_regression_with_issuer_effects(spark, tables):
    s = B.shares(B.panel(tables["t"], tables["h"]))
    fit = B.ols(s, ("investor", "year", "issuer"))
    assert any(t.startswith("issuer_") and fit["estimate"][t] is not None for t in fit["terms"])
    rows = Q.share_regression_with_issuer_effects(spark, tables["root"]).collect()
    assert [r["term"] for r in rows] == fit["terms"]
    for r in rows:
        e, g = fit["estimate"][r["term"]], r["estimate"]
        assert (e is None) == (g is None), r["term"]
        if e is not None:
            assert math.isclose(g, e, rel_tol=1e-6, abs_tol=1e-6), (r["term"], g, e)
            se = fit["std_error"][r["term"]]
            assert (r["std_error"] is None) == (se is None or se == 0), r["term"]
            if r["std_error"] is not None:
                assert math.isclose(r["std_error"], se, rel_tol=1e-6), r["term"]


def test_equity_implied_fx_summary(spark):
    from tests.conftest import data_dir

    root = f"{data_dir()}/sf0.01"
    t = B.load(root)
    s = B.shares(B.panel(t, B.holdings(t, B.crosswalk(t)), B.EQUITY))
    exp = B.fx_summary(B.implied(s, B.ols(s)))
    assert exp.pred_fx.notna().any()
    cols = ["issuer", "year", "fx", "pred_fx", "demand", "pred_demand"]
    assert_frames_match(Q.equity_implied_fx_summary(spark, root), exp, cols[:2], cols, rel=1e-6, abs_tol=1e-6)


def test_share_regression_clustered_errors(spark, tables):
    s = B.shares(B.panel(tables["t"], tables["h"]))
    fit = B.ols(s)
    exp_se = B.clustered_se(fit, "investor")
    rows = Q.share_regression_clustered_errors(spark, tables["root"]).collect()
    assert [r["term"] for r in rows] == fit["terms"]
    checked = 0
    for r in rows:
        e = fit["estimate"][r["term"]]
        assert (e is None) == (r["estimate"] is None), r["term"]
        if e is None:
            assert r["std_error"] is None
            continue
        assert math.isclose(r["estimate"], e, rel_tol=1e-6, abs_tol=1e-6), r["term"]
        se = exp_se[r["term"]]
        if se > 1e-9 * max(1.0, abs(e)):
            assert math.isclose(r["std_error"], se, rel_tol=1e-5), (r["term"], r["std_error"], se)
            checked += 1
    assert checked >= 5


def test_whatif_equity_holdings(spark):
    from tests.conftest import data_dir

    root = f"{data_dir()}/sf0.01"
    t = B.load(root)
    s = B.shares(B.panel(t, B.holdings(t, B.crosswalk(t)), B.EQUITY))
    exp = B.whatif(s, B.gravity(t), B.ols(s))
    assert len(exp) > 0
    cols = ["investor", "issuer", "year", "holding", "wealth", "base", "base_share", "dist", "pred_ln_shares",
            "pred_share", "pred_holding"]
    assert_frames_match(Q.whatif_equity_holdings(spark, root), exp, cols[:3], cols, rel=1e-6, abs_tol=1e-9)


def test_share_regression_by_year(spark):
    from tests.conftest import data_dir

    root = f"{data_dir()}/sf0.01"
    t = B.load(root)
    s = B.shares(B.panel(t, B.holdings(t, B.crosswalk(t))))
    got = {(r["year"], r["term"]): r for r in Q.share_regression_by_year(spark, root).collect()}
    years = sorted({y for y, _ in got})
    assert len(years) > 1
    for year in years:
        part = s[s.year == year]
        fit = B.ols(part, ("investor",))
        for term in ["(Intercept)", "dist", "comlang", "gdp", "gdp_cap"]:
            r = got[(year, term)]
            assert r["n_obs"] == fit["n"] and r["rank"] == fit["rank"], year
            e = fit["estimate"][term]
            assert (e is None) == (r["estimate"] is None), (year, term)
            if e is not None:
                assert math.isclose(r["estimate"], e, rel_tol=1e-6, abs_tol=1e-6), (year, term, r["estimate"], e)
                if fit["n"] > fit["rank"]:
                    assert math.isclose(r["std_error"], fit["std_error"][term], rel_tol=1e-5), (year, term)
