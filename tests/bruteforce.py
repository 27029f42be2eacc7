"""Brute-force versions of the panel jobs in pandas and NumPy, for tests.

Each function follows the written rules of its job row by row on small
tables, with no Spark: dense dummy matrices for the regression, Python's
``re`` for the name patterns, plain loops and merges elsewhere. The Spark jobs
are compared against these on the small test tables.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd

OTH = "OTH"
SURVEY_OVERRIDES = {
    "Kosovo, Rep. of": "KOS",
    "Curaçao and Sint Maarten": "ANT",
    "Netherlands Antilles": "ANT",
    "Curaçao, Kingdom of the Netherlands": "CUW",
    "Sint Maarten, Kingdom of the Netherlands": "SXM",
    "Aruba, Kingdom of the Netherlands": "ABW",
}
ROLE_OVERRIDES = {"Kosovo": "KOS", "Netherlands Antilles": "ANT"}
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
WS = " \t\n\r\f\v"


def load(root: str) -> dict[str, pd.DataFrame]:
    names = ["portfolio_survey", "economies", "country_roles", "gravity_pairs", "fx_quarterly", "currency_map"]
    return {n: pd.read_parquet(f"{root}/{n}.parquet") for n in names}


def missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def number(cell):
    if cell is None or (isinstance(cell, float) and math.isnan(cell)):
        return None
    text = cell.strip(WS)
    value = float(text) if NUMBER.fullmatch(text) else math.inf
    return value if math.isfinite(value) else None


def pattern_hits(name: str, economies: pd.DataFrame) -> set[str]:
    hits = set()
    for iso3, pattern in zip(economies["iso3"], economies["name_pattern"]):
        if iso3 is None or pattern is None or pd.isna(iso3) or pd.isna(pattern):
            continue
        if re.search(pattern, name, re.IGNORECASE):
            hits.add(iso3)
    return hits


def resolve(name: str, economies: pd.DataFrame, overrides: dict[str, str]):
    hits = pattern_hits(name, economies)
    if name in overrides:
        return overrides[name], len(hits)
    return (next(iter(hits)) if len(hits) == 1 else None), len(hits)


def crosswalk(t) -> pd.DataFrame:
    s, eco = t["portfolio_survey"], t["economies"]
    pairs = set(zip(s["country_code"], s["country_name"])) | set(
        zip(s["counterpart_country_code"], s["counterpart_country_name"])
    )
    by_code_map = dict(zip(eco["imf_code"], eco["iso3"]))
    rows = []
    for code, name in pairs:
        by_code = None
        if code is not None and re.fullmatch(r"\s*[0-9]+\s*", code):
            v = by_code_map.get(int(code.strip()))
            by_code = None if v is None or pd.isna(v) else v
        by_name = resolve(name, eco, SURVEY_OVERRIDES)[0]
        rows.append((code, name, by_code, by_name, by_name if by_name is not None else by_code))
    return pd.DataFrame(rows, columns=["imf_code", "country", "iso3_by_code", "iso3_by_name", "iso3"])


def pair_iso3(cw: pd.DataFrame) -> dict:
    return {(code, name): iso3 for code, name, iso3 in zip(cw["imf_code"], cw["country"], cw["iso3"])}


def holdings(t, cw=None) -> pd.DataFrame:
    s = t["portfolio_survey"]
    cw = crosswalk(t) if cw is None else cw
    m = pair_iso3(cw)
    years = [c for c in s.columns if c.startswith("x")]
    rows = []
    for rec in s[s["attribute"] == "Value"].to_dict("records"):
        for c in years:
            v = number(rec[c])
            if v is None:
                continue
            rows.append(
                (
                    m[rec["country_code"], rec["country_name"]],
                    m[rec["counterpart_country_code"], rec["counterpart_country_name"]],
                    rec["country_code"],
                    rec["counterpart_country_code"],
                    rec["indicator_code"],
                    rec["sector_code"],
                    rec["counterpart_sector_code"],
                    int(c[1:]),
                    v,
                )
            )
    return pd.DataFrame(
        rows,
        columns=[
            "country_iso3",
            "counterpart_iso3",
            "country_code",
            "counterpart_country_code",
            "indicator",
            "sector",
            "counterpart_sector",
            "year",
            "holding",
        ],
    )


def groups(t) -> pd.DataFrame:
    rows = set()
    for rec in t["country_roles"].to_dict("records"):
        iso3 = resolve(rec["country"], t["economies"], ROLE_OVERRIDES)[0]
        if iso3 is None:
            continue
        if rec["type"] == "issuer":
            rows.add(("issuer", iso3))
        if rec["type"] == "Investor":
            rows.add(("investor", iso3))
        if rec["market"] == "tax haven":
            rows.add(("tax_haven", iso3))
    for g in ("investor", "tax_haven"):
        for c in ("CUW", "SXM"):
            rows.add((g, c))
    return pd.DataFrame(sorted(rows), columns=["grp", "iso3"])


DEBT = "I_A_D_T_T_BP6_USD"
EQUITY = "I_A_E_T_T_BP6_USD"


def bilateral(t, h=None, indicator: str = DEBT) -> pd.DataFrame:
    h = holdings(t) if h is None else h
    g = groups(t)
    inv = set(g.loc[g.grp == "investor", "iso3"])
    iss = set(g.loc[g.grp == "issuer", "iso3"])
    k = h[
        (h.year >= 2002)
        & (h.year <= 2019)
        & (h.indicator == indicator)
        & (h.sector == "T")
        & (h.counterpart_sector == "T")
        & h.counterpart_iso3.notna()
    ].copy()
    k["investor"] = [c if c in inv else OTH for c in k.country_iso3]
    k["issuer"] = [c if c in iss else OTH for c in k.counterpart_iso3]
    return k.groupby(["investor", "issuer", "year"], as_index=False)["holding"].sum()


def gravity(t) -> pd.DataFrame:
    g = t["gravity_pairs"]
    g = g[g.year >= 2002]

    def ln(x):
        return np.where(x > 0, np.log(np.where(x > 0, x, 1.0)), np.nan)

    return pd.DataFrame(
        {
            "year": g.year.values,
            "investor": g.iso3_o.values,
            "issuer": g.iso3_d.values,
            "dist": g.distw.values / 1000.0,
            "comlang": g.comlang_off.values,
            "gdp": ln(g.gdp_d.values.astype(float)),
            "gdp_cap": ln(g.gdpcap_d.values.astype(float)),
        }
    )


def fx(t) -> pd.DataFrame:
    r = t["fx_quarterly"].copy()
    r["year"] = (1960 + np.floor(r.quarter / 4)).astype(int)
    r["qoy"] = (np.mod(r.quarter, 4) + 1).astype(int)
    r = r[(r.year >= 2002) & (r.qoy == 4)]
    r["fx"] = [None if (v is None or pd.isna(v) or v == 0) else 1.0 / v for v in r.fx_per_usd]
    cm = t["currency_map"]
    rows = []
    for rec in r.to_dict("records"):
        hits = cm[cm.iso_currency_code == rec["iso_currency"]]
        if len(hits) == 0:
            rows.append((rec["year"], rec["fx"], rec["iso_currency"], None))
        for country in hits.iso_country_code:
            rows.append((rec["year"], rec["fx"], rec["iso_currency"], None if pd.isna(country) else country))
    return pd.DataFrame(rows, columns=["year", "fx", "currency", "issuer"])


def panel(t, h=None, indicator: str = DEBT) -> pd.DataFrame:
    b = bilateral(t, h, indicator)
    p = b.merge(gravity(t), on=["investor", "issuer", "year"], how="left")
    f = fx(t)
    f = f[f.issuer.notna()]
    return p.merge(f, on=["issuer", "year"], how="left")


def shares(p: pd.DataFrame, base: str = "inside") -> pd.DataFrame:
    p = p.copy()
    rows = []
    for _, grp in p.groupby(["investor", "year"]):
        wealth = grp.holding.sum()
        if base == "inside":
            b = grp.loc[grp.issuer != OTH, "holding"].sum()
        else:
            b = grp.loc[grp.issuer == OTH, "holding"].sum()
        for rec in grp.to_dict("records"):
            h = rec["holding"]
            share = h / wealth if wealth != 0 else None
            base_share = b / wealth if wealth != 0 else None
            nonbase = None if base_share is None else 1.0 - base_share
            if wealth == 0:
                status = "undefined"
            elif b == 0 and h > 0:
                status = "pos_inf"
            elif b == 0:
                status = "undefined"
            elif h == 0:
                status = "neg_inf"
            elif h / b < 0:
                status = "undefined"
            else:
                status = "ok"
            ln = math.log(share / base_share) if status == "ok" else None
            rec.update(
                wealth=wealth, base=b, share=share, base_share=base_share, nonbase_share=nonbase,
                ln_shares=ln, share_status=status,
            )
            rows.append(rec)
    return pd.DataFrame(rows)


REGRESSORS = ["dist", "comlang", "gdp", "gdp_cap"]


def sample_mask(s: pd.DataFrame) -> np.ndarray:
    m = (s.share_status == "ok").values
    for c in ["ln_shares"] + REGRESSORS + ["investor", "issuer", "year"]:
        m &= s[c].notna().values
    return m


def ols(s: pd.DataFrame, effects=("investor", "year")):
    """Dense-matrix fit with sequential alias detection by rank."""
    smp = s[sample_mask(s)]
    cols = [np.ones(len(smp))] + [smp[c].astype(float).values for c in REGRESSORS]
    terms = ["(Intercept)"] + REGRESSORS
    for e in effects:
        for lv in sorted(s[e].dropna().unique()):
            cols.append((smp[e].values == lv).astype(float))
            terms.append(f"{e}_{lv}")
    x_all = np.column_stack(cols)
    y = smp.ln_shares.astype(float).values
    kept = []
    for j in range(x_all.shape[1]):
        trial = x_all[:, kept + [j]]
        if np.linalg.matrix_rank(trial, tol=1e-7 * max(1.0, np.linalg.norm(trial, 2))) == len(kept) + 1:
            kept.append(j)
    x = x_all[:, kept]
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    n, k = x.shape
    rss = float(resid @ resid)
    sigma2 = rss / (n - k)
    cov = sigma2 * np.linalg.inv(x.T @ x)
    est = {t: None for t in terms}
    se = {t: None for t in terms}
    for i, j in enumerate(kept):
        est[terms[j]] = float(beta[i])
        se[terms[j]] = float(math.sqrt(cov[i, i]))
    return {
        "terms": terms,
        "estimate": est,
        "std_error": se,
        "n": n,
        "rank": k,
        "rss": rss,
        "tss": float(((y - y.mean()) ** 2).sum()),
        "resid": resid,
        "x": x,
        "kept_terms": [terms[j] for j in kept],
        "sample": smp,
    }


def clustered_se(fit, cluster: str) -> dict:
    """Cluster-robust standard errors from the dense design, one cluster at a time."""
    x, e = fit["x"], fit["resid"]
    groups = fit["sample"][cluster].values
    labels = sorted(set(groups))
    meat = np.zeros((x.shape[1], x.shape[1]))
    for g in labels:
        m = groups == g
        score = x[m].T @ e[m]
        meat += np.outer(score, score)
    bread = np.linalg.inv(x.T @ x)
    n, k = x.shape
    factor = len(labels) / (len(labels) - 1) * (n - 1) / (n - k)
    cov = factor * bread @ meat @ bread
    return {t: float(math.sqrt(cov[i, i])) for i, t in enumerate(fit["kept_terms"])}


def predict(s: pd.DataFrame, fit) -> np.ndarray:
    e = {t: (v if v is not None else 0.0) for t, v in fit["estimate"].items()}
    out = []
    mask = sample_mask(s)
    for ok, rec in zip(mask, s.to_dict("records")):
        if not ok:
            out.append(None)
            continue
        inv_t, yr_t = f"investor_{rec['investor']}", f"year_{rec['year']}"
        if inv_t not in e or yr_t not in e:
            out.append(None)
            continue
        v = e["(Intercept)"] + sum(e[r] * rec[r] for r in REGRESSORS) + e[inv_t] + e[yr_t]
        out.append(v)
    return np.array(out, dtype=object)


def implied(s: pd.DataFrame, fit) -> pd.DataFrame:
    s = s.copy()
    s["pred_ln_shares"] = predict(s, fit)
    s["pred_share"] = [None if missing(p) else math.exp(p) * b for p, b in zip(s.pred_ln_shares, s.base_share)]
    out = []
    for _, grp in s.groupby(["investor", "year"]):
        pis = sum(v for v in grp.pred_share if not missing(v))
        pos = 1.0 - pis if 1.0 - pis >= 0 else None
        for rec in grp.to_dict("records"):
            pw = None if (pos is None or pos == 0) else rec["base"] / pos
            rec.update(
                pred_inside_share=pis,
                pred_outside_share=pos,
                pred_wealth=pw,
                pred_holding=None if (pw is None or missing(rec["pred_share"])) else pw * rec["pred_share"],
            )
            out.append(rec)
    return pd.DataFrame(out)


def fx_summary(w: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for (issuer, year), grp in w.groupby(["issuer", "year"]):
        oth = grp.loc[grp.investor == OTH, "holding"].sum()
        demand = grp.holding.sum() - oth
        pred_demand = sum(v for v in grp.pred_holding if v is not None and not pd.isna(v))
        fxs = list(grp.fx)
        fx_mean = None if any(v is None or pd.isna(v) for v in fxs) else float(np.mean(fxs))
        pred_fx = None if (demand == 0 or fx_mean is None) else fx_mean / demand * pred_demand
        rows.append((issuer, year, fx_mean, pred_fx, demand, pred_demand))
    return pd.DataFrame(rows, columns=["issuer", "year", "fx", "pred_fx", "demand", "pred_demand"])


def relocated(g: pd.DataFrame, mover="NZL", host="CHE") -> pd.DataFrame:
    selfd = g[(g.investor == host) & (g.issuer == host)].dist.dropna().unique()
    assert len(selfd) <= 1
    s_val = selfd[0] if len(selfd) else None
    rows = []
    for rec in g[(g.investor == host) | (g.issuer == host)].to_dict("records"):
        i, j = rec["investor"], rec["issuer"]
        if (i, j) == (mover, host):
            rows.append((mover, host, rec["year"], s_val))
        elif (i, j) == (host, mover):
            rows.append((host, mover, rec["year"], s_val))
        elif (i, j) == (host, host):
            rows.append((mover, mover, rec["year"], s_val))
        elif j == host:
            rows.append((i, mover, rec["year"], rec["dist"]))
        else:
            rows.append((mover, j, rec["year"], rec["dist"]))
    return pd.DataFrame(rows, columns=["investor", "issuer", "year", "dist_new"])


def whatif(s: pd.DataFrame, g: pd.DataFrame, fit, mover="NZL", host="CHE") -> pd.DataFrame:
    ov = relocated(g, mover, host)
    m = s[(s.investor == mover) | (s.issuer == mover)].merge(ov, on=["investor", "issuer", "year"], how="left")
    m["dist"] = [n if (n is not None and not pd.isna(n)) else d for n, d in zip(m.dist_new, m.dist)]
    m = m.drop(columns=["dist_new"])
    m["pred_ln_shares"] = predict(m, fit)
    m["pred_share"] = [None if missing(p) else math.exp(p) * b for p, b in zip(m.pred_ln_shares, m.base_share)]
    m["pred_holding"] = [None if missing(p) else p * w for p, w in zip(m.pred_share, m.wealth)]
    return m


def fx_by_currency(summary: pd.DataFrame, t) -> pd.DataFrame:
    """Issuer-year rates and demands summed per currency, one issuer at a time."""
    users = fx(t)
    users = users[users.issuer.notna()][["issuer", "year", "currency"]].drop_duplicates()
    acc: dict = {}
    for rec in summary.to_dict("records"):
        for cur in users[(users.issuer == rec["issuer"]) & (users.year == rec["year"])].currency:
            acc.setdefault((cur, rec["year"]), []).append(rec)
    rows = []
    for (cur, year), recs in acc.items():
        fxs = [r["fx"] for r in recs]
        fx_mean = None if any(missing(v) for v in fxs) else float(np.mean(fxs))
        demand = sum(r["demand"] for r in recs)
        pred_demand = sum(r["pred_demand"] for r in recs)
        pred_fx = None if (demand == 0 or fx_mean is None) else fx_mean / demand * pred_demand
        rows.append((cur, year, len(recs), fx_mean, pred_fx, demand, pred_demand))
    return pd.DataFrame(rows, columns=["currency", "year", "n_issuers", "fx", "pred_fx", "demand", "pred_demand"])
