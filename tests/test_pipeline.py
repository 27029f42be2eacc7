"""Every job against its brute-force version on the smallest tables and the odd ones.

The odd tables carry nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from crossfolio import queries as Q
from tests import bruteforce as B
from tests.compare import assert_frames_match


@pytest.fixture(scope="module")
def case(spark):
    from tests.conftest import data_dir

    root = f"{data_dir()}/sf0.001"
    t = B.load(root)
    cw = B.crosswalk(t)
    h = B.holdings(t, cw)
    p = B.panel(t)
    s = B.shares(p)
    fit = B.ols(s)
    return {"root": root, "t": t, "cw": cw, "h": h, "p": p, "s": s, "fit": fit}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw(request, spark):
    """Only the raw tables and the crosswalk."""
    from tests.conftest import data_dir

    root = f"{data_dir()}/{request.param}"
    t = B.load(root)
    return {"root": root, "t": t, "cw": B.crosswalk(t)}


def test_country_crosswalk(spark, raw):
    cols = ["imf_code", "country", "iso3_by_code", "iso3_by_name", "iso3"]
    assert_frames_match(Q.country_crosswalk(spark, raw["root"]), raw["cw"], ["imf_code", "country"], cols)


def test_unmapped_countries(spark, raw):
    cw = raw["cw"]
    exp = cw[cw.iso3.isna()][["imf_code", "country"]]
    assert_frames_match(Q.unmapped_countries(spark, raw["root"]), exp, ["imf_code", "country"], ["imf_code", "country"])


def test_crosswalk_code_conflicts(spark, raw):
    cw = raw["cw"]
    rows = []
    for code, grp in cw.groupby("imf_code"):
        n_iso3 = grp.iso3.dropna().nunique()
        if n_iso3 >= 2:
            rows.append((code, n_iso3, grp.country.nunique()))
    exp = pd.DataFrame(rows, columns=["imf_code", "n_iso3", "n_names"])
    cols = ["imf_code", "n_iso3", "n_names"]
    assert_frames_match(Q.crosswalk_code_conflicts(spark, raw["root"]), exp, ["imf_code"], cols)


def test_country_groups_raw(spark, raw):
    assert_frames_match(Q.country_groups(spark, raw["root"]), B.groups(raw["t"]), ["grp", "iso3"], ["grp", "iso3"])


def test_build_gravity_raw(spark, raw):
    cols = ["year", "investor", "issuer", "dist", "comlang", "gdp", "gdp_cap"]
    assert_frames_match(Q.build_gravity(spark, raw["root"]), B.gravity(raw["t"]), ["investor", "issuer", "year"], cols)


def test_build_year_end_fx_raw(spark, raw):
    cols = ["year", "fx", "currency", "issuer"]
    assert_frames_match(Q.build_year_end_fx(spark, raw["root"]), B.fx(raw["t"]), ["currency", "issuer", "year"], cols)


def test_ingest_matches_row_by_row(spark, raw):
    """Also where one code carries names of several countries, as in the odd tables."""
    exp = B.holdings(raw["t"], raw["cw"])
    got = Q.ingest_survey_holdings(spark, raw["root"]).toPandas()
    assert list(got.columns) == list(exp.columns)
    cols = list(exp.columns)
    rows = lambda df: Counter(tuple(None if B.missing(v) else v for v in r) for r in df[cols].itertuples(index=False, name=None))
    assert rows(got) == rows(exp)


def test_bilateral_holdings(spark, case):
    exp = B.bilateral(case["t"], case["h"])
    cols = ["investor", "issuer", "year", "holding"]
    assert_frames_match(Q.bilateral_holdings(spark, case["root"]), exp, cols[:3], cols, rel=1e-12)


def test_merged_panel(spark, case):
    cols = ["investor", "issuer", "year", "holding", "dist", "comlang", "gdp", "gdp_cap", "fx", "currency"]
    assert_frames_match(Q.merged_panel(spark, case["root"]), case["p"], ["investor", "issuer", "year"], cols, rel=1e-12)


def test_portfolio_shares(spark, case):
    cols = ["investor", "issuer", "year", "holding", "wealth", "base", "share", "base_share", "nonbase_share",
            "ln_shares", "share_status"]
    assert_frames_match(Q.portfolio_shares(spark, case["root"]), case["s"], ["investor", "issuer", "year"], cols,
                        rel=1e-9, abs_tol=1e-12)


def test_portfolio_shares_outside_base(spark, case):
    cols = ["investor", "issuer", "year", "holding", "wealth", "base", "share", "base_share", "nonbase_share",
            "ln_shares", "share_status"]
    exp = B.shares(case["p"], base="outside")
    assert_frames_match(Q.portfolio_shares_outside_base(spark, case["root"]), exp, ["investor", "issuer", "year"],
                        cols, rel=1e-9, abs_tol=1e-12)


def test_estimation_sample_size(spark, case):
    assert Q.estimation_sample(spark, case["root"]).count() == case["fit"]["n"]


def test_share_regression_coefficients(spark, case):
    fit = case["fit"]
    got = {r["term"]: r for r in Q.share_regression_coefficients(spark, case["root"]).collect()}
    assert list(got) == fit["terms"] or set(got) == set(fit["terms"])
    for term in fit["terms"]:
        e, g = fit["estimate"][term], got[term]["estimate"]
        assert (e is None) == (g is None), term
        if e is not None:
            assert math.isclose(g, e, rel_tol=1e-6, abs_tol=1e-8), (term, g, e)
            assert math.isclose(got[term]["std_error"], fit["std_error"][term], rel_tol=1e-6), term


def test_fit_stats(spark, case):
    fit = case["fit"]
    row = Q.share_regression_fit_stats(spark, case["root"]).first()
    assert row["n_obs"] == fit["n"] and row["rank"] == fit["rank"]
    assert math.isclose(row["r_squared"], 1 - fit["rss"] / fit["tss"], rel_tol=1e-8)
    q = np.quantile(fit["resid"], [0, 0.25, 0.5, 0.75, 1])
    got = [row["resid_min"], row["resid_q1"], row["resid_median"], row["resid_q3"], row["resid_max"]]
    assert np.allclose(got, q, rtol=1e-6, atol=1e-8)


def test_fitted_residuals_sum_to_zero_per_effect(spark, case):
    df = Q.fitted_log_shares(spark, case["root"]).toPandas()
    for eff in ("investor", "year"):
        sums = df.groupby(eff)["resid"].sum()
        assert np.allclose(sums.values, 0.0, atol=1e-7)


def test_implied_fx_summary(spark, case):
    w = B.implied(case["s"], case["fit"])
    exp = B.fx_summary(w)
    cols = ["issuer", "year", "fx", "pred_fx", "demand", "pred_demand"]
    assert_frames_match(Q.implied_fx_summary(spark, case["root"]), exp, ["issuer", "year"], cols, rel=1e-6,
                        abs_tol=1e-6)


def test_implied_wealth(spark, case):
    w = B.implied(case["s"], case["fit"])
    cols = ["investor", "issuer", "year", "pred_share", "pred_inside_share", "pred_outside_share", "pred_wealth",
            "pred_holding"]
    assert_frames_match(Q.implied_wealth(spark, case["root"]), w, ["investor", "issuer", "year"], cols, rel=1e-6,
                        abs_tol=1e-9)


def test_relocated_distances(spark, case):
    g = B.gravity(case["t"])
    cols = ["investor", "issuer", "year", "dist_new"]
    assert_frames_match(Q.relocated_distances(spark, case["root"]), B.relocated(g), cols[:3], cols)


def test_whatif_holdings(spark, case):
    g = B.gravity(case["t"])
    exp = B.whatif(case["s"], g, case["fit"])
    cols = ["investor", "issuer", "year", "holding", "wealth", "base", "base_share", "dist", "pred_ln_shares",
            "pred_share", "pred_holding"]
    assert_frames_match(Q.whatif_holdings(spark, case["root"]), exp, cols[:3], cols, rel=1e-6, abs_tol=1e-9)


def test_whatif_flows(spark, case):
    g = B.gravity(case["t"])
    w = B.whatif(case["s"], g, case["fit"])
    into = w[w.issuer == "NZL"]
    rows = []
    for year, grp in into.groupby("year"):
        pred = sum(v for v in grp.pred_holding if v is not None and not pd.isna(v))
        act = grp.holding.sum() - grp.loc[grp.investor == "OTH", "holding"].sum()
        rows.append((year, pred, act))
    exp = pd.DataFrame(rows, columns=["year", "pred_holding", "holding"])
    assert_frames_match(Q.whatif_inflows(spark, case["root"]), exp, ["year"], ["year", "pred_holding", "holding"],
                        rel=1e-6)
    out = w[w.investor == "NZL"]
    rows = []
    for year, grp in out.groupby("year"):
        pred = sum(v for v in grp.pred_holding if v is not None and not pd.isna(v))
        rows.append((year, pred, grp.wealth.sum() - grp.base.sum(), grp.loc[grp.issuer != "OTH", "holding"].sum()))
    exp = pd.DataFrame(rows, columns=["year", "pred_holding", "holding", "inside_holding"])
    assert_frames_match(Q.whatif_outflows(spark, case["root"]), exp, ["year"],
                        ["year", "pred_holding", "holding", "inside_holding"], rel=1e-6)
