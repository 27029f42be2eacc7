"""The remaining jobs against brute-force versions on the smallest tables."""

from __future__ import annotations

import math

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
    p = B.panel(t)
    s = B.shares(p)
    fit = B.ols(s)
    return {"root": root, "t": t, "p": p, "s": s, "fit": fit, "g": B.gravity(t)}


def test_investor_year_totals(spark, case):
    b = B.bilateral(case["t"])
    rows = []
    for (inv, year), grp in b.groupby(["investor", "year"]):
        rows.append((inv, year, grp.holding.sum(), grp.loc[grp.issuer != "OTH", "holding"].sum(), len(grp)))
    exp = pd.DataFrame(rows, columns=["investor", "year", "wealth", "base", "n_issuers"])
    cols = ["investor", "year", "wealth", "base", "n_issuers"]
    assert_frames_match(Q.investor_year_totals(spark, case["root"]), exp, cols[:2], cols, rel=1e-12)


def test_panel_missing_covariates(spark, case):
    p = case["p"]
    rows = []
    for year, grp in p.groupby("year"):
        oth = (grp.investor == "OTH") | (grp.issuer == "OTH")
        no_g = grp[["dist", "comlang", "gdp", "gdp_cap"]].isna().any(axis=1)
        no_fx = grp.fx.isna()
        for reason, mask in (("no_gravity", no_g), ("no_fx", no_fx)):
            if mask.any():
                rows.append((year, reason, int(mask.sum()), int((mask & oth).sum())))
    exp = pd.DataFrame(rows, columns=["year", "reason", "n_rows", "n_oth"])
    cols = ["year", "reason", "n_rows", "n_oth"]
    assert_frames_match(Q.panel_missing_covariates(spark, case["root"]), exp, cols[:2], cols)


def test_share_status_counts_and_undefined(spark, case):
    s = case["s"].copy()
    s["in_sample"] = B.sample_mask(s)
    exp = s.groupby(["year", "share_status"]).agg(n_rows=("holding", "size"), n_in_sample=("in_sample", "sum"))
    exp = exp.reset_index()
    cols = ["year", "share_status", "n_rows", "n_in_sample"]
    assert_frames_match(Q.share_status_counts(spark, case["root"]), exp, cols[:2], cols)
    und = s[s.share_status == "undefined"]
    cols = ["investor", "issuer", "year", "holding", "wealth", "base", "share_status"]
    assert_frames_match(Q.undefined_shares_audit(spark, case["root"]), und, cols[:3], cols, rel=1e-12)


def test_shares_excluding_havens(spark, case):
    g = B.groups(case["t"])
    havens = set(g.loc[g.grp == "tax_haven", "iso3"]) - {"OTH"}
    exp = B.shares(case["p"][~case["p"].issuer.isin(havens)])
    cols = ["investor", "issuer", "year", "holding", "wealth", "base", "share", "base_share", "nonbase_share",
            "ln_shares", "share_status"]
    assert_frames_match(Q.shares_excluding_havens(spark, case["root"]), exp, cols[:3], cols, rel=1e-9, abs_tol=1e-12)


def test_implied_fx_outside_base(spark, case):
    s = B.shares(case["p"], base="outside")
    exp = B.fx_summary(B.implied(s, B.ols(s)))
    cols = ["issuer", "year", "fx", "pred_fx", "demand", "pred_demand"]
    assert_frames_match(Q.implied_fx_outside_base(spark, case["root"]), exp, cols[:2], cols, rel=1e-6, abs_tol=1e-6)


def test_overweight_and_wealth_error(spark, case):
    w = B.implied(case["s"], case["fit"])
    per = w.groupby(["investor", "year"]).agg(
        pred_inside_share=("pred_inside_share", "first"),
        pred_wealth=("pred_wealth", "first"),
        wealth=("wealth", "first"),
        nonbase_share=("nonbase_share", "first"),
    ).reset_index()
    over = per[per.pred_inside_share > 1]
    cols = ["investor", "year", "pred_inside_share", "nonbase_share"]
    assert_frames_match(Q.overweight_investor_years(spark, case["root"]), over, cols[:2], cols, rel=1e-6)
    per["wealth_error"] = [
        None if (B.missing(pw) or wl == 0) else (wl - pw) / wl for wl, pw in zip(per.wealth, per.pred_wealth)
    ]
    cols = ["investor", "year", "wealth", "pred_wealth", "wealth_error"]
    assert_frames_match(Q.wealth_prediction_error(spark, case["root"]), per, cols[:2], cols, rel=1e-6, abs_tol=1e-9)


def test_whatif_refit_coefficients(spark, case):
    ov = B.relocated(case["g"])
    moved = case["s"].merge(ov, on=["investor", "issuer", "year"], how="left")
    moved["dist"] = [n if not B.missing(n) else d for n, d in zip(moved.dist_new, moved.dist)]
    fit = B.ols(moved.drop(columns=["dist_new"]))
    got = {r["term"]: r for r in Q.whatif_refit_coefficients(spark, case["root"]).collect()}
    for term in fit["terms"]:
        e, g = fit["estimate"][term], got[term]["estimate"]
        assert (e is None) == (g is None), term
        if e is not None:
            assert math.isclose(g, e, rel_tol=1e-6, abs_tol=1e-8), term


def test_whatif_vs_baseline_and_reports(spark, case):
    w = B.whatif(case["s"], case["g"], case["fit"])
    base = case["s"].copy()
    base["base_ln"] = B.predict(base, case["fit"])
    w = w.merge(base[["investor", "issuer", "year", "dist", "base_ln"]].rename(columns={"dist": "dist_old"}),
                on=["investor", "issuer", "year"])
    w["base_pred_holding"] = [None if B.missing(p) else math.exp(p) * bs * wl
                              for p, bs, wl in zip(w.base_ln, w.base_share, w.wealth)]
    cols = ["investor", "issuer", "year", "holding", "dist_old", "dist", "base_pred_holding", "pred_holding"]
    assert_frames_match(Q.whatif_vs_baseline(spark, case["root"]), w, cols[:3], cols, rel=1e-6, abs_tol=1e-9)
    flows = Q.report_flows(spark, case["root"]).toPandas()
    inflow = Q.whatif_inflows(spark, case["root"]).toPandas()
    for rec in inflow.to_dict("records"):
        got = flows[(flows.direction == "into") & (flows.year == rec["year"])].set_index("label")["value"]
        assert got["Predicted"] == pytest.approx(rec["pred_holding"] / 1e9)
        assert got["Actual"] == pytest.approx(rec["holding"] / 1e9)
    pair = Q.report_pair_series(spark, case["root"]).toPandas()
    s = case["s"]
    exp = s[(s.investor == "USA") & (s.issuer == "GBR")]
    assert sorted(pair.year) == sorted(exp.year)
    fit_rows = Q.report_share_fit(spark, case["root"]).count()
    assert fit_rows == int(s.investor.isin(["USA", "DEU"]).sum())


def test_name_checks(spark, case):
    eco = case["t"]["economies"]
    rows = []
    for rec in eco.to_dict("records"):
        if B.missing(rec["iso3"]) or B.missing(rec["name"]):
            continue
        resolved, n = B.resolve(rec["name"], eco, B.SURVEY_OVERRIDES)
        if resolved != rec["iso3"]:
            rows.append((rec["imf_code"], rec["name"], rec["iso3"], resolved, n))
    exp = pd.DataFrame(rows, columns=["imf_code", "name", "iso3", "resolved", "n_matches"])
    cols = ["imf_code", "name", "iso3", "resolved", "n_matches"]
    assert_frames_match(Q.dictionary_pattern_check(spark, case["root"]), exp, ["imf_code"], cols)
    roles = case["t"]["country_roles"]
    rows = []
    for rec in roles.to_dict("records"):
        resolved, n = B.resolve(rec["country"], eco, B.ROLE_OVERRIDES)
        if resolved is None:
            rows.append((rec["country"], rec["type"], rec["market"], n))
    exp = pd.DataFrame(rows, columns=["country", "type", "market", "n_matches"])
    cols = ["country", "type", "market", "n_matches"]
    assert_frames_match(Q.unmapped_roles(spark, case["root"]), exp, ["country", "type"], cols)
