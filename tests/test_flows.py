"""Holdings between all countries and the relocation of every issuer, against plain loops."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from crossfolio import queries as Q
from tests import bruteforce as B
from tests.compare import assert_frames_match

KEYS = ["investor", "issuer", "year"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def totals(request):
    """The folder and its holdings summed per indicator, reporter, counterpart and year."""
    from tests.conftest import data_dir

    root = f"{data_dir()}/{request.param}"
    h = B.holdings(B.load(root))
    h = h[(h.sector == "T") & (h.counterpart_sector == "T") & h.country_iso3.notna() & h.counterpart_iso3.notna()]
    sums = h.groupby(["indicator", "country_iso3", "counterpart_iso3", "year"]).holding.sum()
    return root, {i: sums[i].to_dict() for i in set(h.indicator)}


def test_mirror_holdings(spark, totals):
    root, sums = totals
    assets = sums.get("I_A_D_T_T_BP6_USD", {})
    liabilities = {(b, a, y): v for (a, b, y), v in sums.get("I_L_D_T_T_BP6_USD", {}).items()}
    rows = []
    for key in assets.keys() | liabilities.keys():
        a, b = assets.get(key), liabilities.get(key)
        status = "assets_only" if b is None else "liabilities_only" if a is None else "both"
        rows.append((*key, a, b, None if status != "both" else b - a, status))
    cols = [*KEYS, "assets", "liabilities", "gap", "status"]
    got = Q.mirror_holdings_check(spark, root)
    assert got.columns == cols
    assert_frames_match(got, pd.DataFrame(rows, columns=cols), KEYS, cols, abs_tol=1e-3)


def test_valuation_and_flows(spark, totals):
    root, sums = totals
    periods = pd.read_parquet(f"{root}/currency_periods.parquet").to_dict("records")
    rates: dict = {}
    for name in ("fx_withdrawn", "fx_quarterly"):
        found: dict = {}
        for r in pd.read_parquet(f"{root}/{name}.parquet").to_dict("records"):
            if not B.missing(r["quarter"]) and r["quarter"] % 4 == 3 and not B.missing(r["fx_per_usd"]) and r["fx_per_usd"]:
                key = r["iso_currency"], 1960 + int(r["quarter"] // 4)
                found[key] = max(found.get(key, -math.inf), 1 / r["fx_per_usd"])
        rates |= found
    holdings, rows = sums.get("I_A_D_T_T_BP6_USD", {}), []
    for (investor, issuer, year), now in holdings.items():
        before = holdings.get((investor, issuer, year - 1))
        if before is None:
            continue
        used = [
            (p["first_year"], p["iso_currency_code"])
            for p in periods
            if p["iso_country_code"] == issuer and p["first_year"] <= year and (B.missing(p["last_year"]) or year <= p["last_year"])
        ]
        currency = max(used)[1] if used else None
        fx, prev = rates.get((currency, year)), rates.get((currency, year - 1))
        change = before * (fx / prev - 1) if fx and prev else None
        rows.append((investor, issuer, year, now, before, currency, fx, prev, change, None if change is None else now - before - change))
    cols = [*KEYS, "holding", "prev_holding", "currency", "fx", "prev_fx", "valuation", "flow"]
    got = Q.holdings_valuation_and_flows(spark, root)
    assert got.columns == cols
    assert_frames_match(got, pd.DataFrame(rows, columns=cols), KEYS, cols, abs_tol=1e-3)


def test_relocation_of_every_issuer(spark, tiny_root):
    t = B.load(tiny_root)
    s, g = B.shares(B.panel(t)), B.gravity(t)
    fit = B.ols(s)
    s["before"] = B.predict(s, fit)
    issuers = B.groups(t).query("grp == 'issuer' and iso3 != 'CHE'").iso3
    rows = []
    for mover in sorted(issuers):
        w = B.whatif(s, g, fit, mover=mover)
        for year, part in w[w.issuer == mover].groupby("year"):
            both = [(math.exp(b) * r * v, p) for b, r, v, p in zip(part.before, part.base_share, part.wealth, part.pred_holding) if not B.missing(b) and not B.missing(p)]
            base, pred = (sum(x) for x in zip(*both)) if both else (None, None)
            rows.append((mover, year, len(both), base, pred, pred / base - 1 if base else None))
    cols = ["mover", "year", "n_rows", "base_pred_holding", "pred_holding", "effect"]
    got = Q.relocation_by_mover(spark, tiny_root)
    assert got.columns == cols
    assert_frames_match(got, pd.DataFrame(rows, columns=cols), cols[:2], cols, rel=1e-6)
