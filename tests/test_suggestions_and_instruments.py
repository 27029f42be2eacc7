"""Spelling suggestions and the instrumented regression against plain versions."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crossfolio import queries as Q
from crossfolio.operators.instruments import instrumented_fit
from crossfolio.operators.spelling import close_spellings
from crossfolio.plans.groups import ROLE_NAME_OVERRIDES
from crossfolio.plans.suggestions import country_suggestions
from tests import bruteforce as B
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    root = f"{data_dir()}/{request.param}"
    return root, B.load(root)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def spellings(name: str) -> tuple[str, set[str]]:
    def plain(text):
        return re.sub(r"[\W_]+", " ", text.lower()).strip()

    return plain(name), {plain(part) for part in [name, *re.split(r"[,:;()]", name)]} - {""}


def suggested(name: str, countries: set[tuple[str, str]]) -> list[tuple]:
    """Every country compared with the name, the likeliest first."""
    owners = defaultdict(set)
    for iso3, known in countries:
        for s in spellings(known)[1]:
            owners[s].add(iso3)
    best: dict = {}
    whole, own = spellings(name)
    for iso3, known in countries:
        known_whole, others = spellings(known)
        for a in own:
            for b in others:
                if a == whole or b == known_whole or len(owners[b]) == 1:
                    n, longer = edits(a, b), max(len(a), len(b))
                    if n <= longer // 3:
                        best[iso3] = min(best.get(iso3, (9.0,)), (n / longer, n, known))
    ranked = sorted((gap, iso3, n, known) for iso3, (gap, n, known) in best.items())
    return [(i, iso3, known, n, pytest.approx(1 - gap)) for i, (gap, iso3, n, known) in enumerate(ranked, 1)]


def test_no_close_spelling_is_missed(spark):
    rng = random.Random(3)  # made-up words of few letters, so that many are close
    words = ["".join(rng.choice("abé ") for _ in range(rng.randint(1, 9))) for _ in range(240)]
    one, other = sorted(set(words[:120])), sorted(set(words[120:]))
    left = spark.createDataFrame([(w,) for w in [*one, one[0], None, ""]], "spelling string")
    right = spark.createDataFrame([(w,) for w in [*other, None]], "known_spelling string")
    for letters in (2, 3, 5):
        found = {(r.spelling, r.known_spelling): r.distance for r in close_spellings(left, right, letters).collect()}
        plain = {(a, b): edits(a, b) for a in one for b in other}
        assert found == {pair: n for pair, n in plain.items() if n <= max(map(len, pair)) // letters}
    with pytest.raises(ValueError):
        close_spellings(left, right, 1)


def test_suggestions_by_hand(spark):
    economies = spark.createDataFrame(  # made-up dictionary
        [("AAA", "Zorland, Rep. of"), ("BBB", "Quimby, Rep. of"), ("CCC", "Quimby: Islands"), (None, "Worlds")], "iso3 string, name string"
    )
    names = spark.createDataFrame(
        [("survey", n) for n in ("Zorlant", "Quimby", "Elsewhere, Rep. of", "World", "--", None)], "origin string, name string"
    )
    found = defaultdict(list)
    for r in country_suggestions(names, economies).orderBy("position").collect():
        found[r.name].append((r.iso3, r.distance))
    assert found == {
        "Zorlant": [("AAA", 1)],
        "Quimby": [("BBB", 0), ("CCC", 0)],
        "Elsewhere, Rep. of": [(None, None)],
        "World": [(None, None)],
        "--": [(None, None)],
        None: [(None, None)],
    }


def test_suggestions_for_all_unresolved_names(spark, tables):
    root, t = tables
    cw, economies = B.crosswalk(t), t["economies"]
    names = {("survey", n) for n, iso3 in zip(cw.country, cw.iso3) if B.missing(iso3)}
    roles = {n for n in t["country_roles"].country if not B.missing(n)}
    names |= {("country_roles", n) for n in roles if B.missing(B.resolve(n, economies, ROLE_NAME_OVERRIDES)[0])}
    countries = {(i, n) for i, n in zip(economies.iso3, economies.name) if not B.missing(i) and not B.missing(n)}
    got = defaultdict(list)
    for r in Q.country_name_suggestions(spark, root).orderBy("position").collect():
        got[r.origin, r.name].append((r.position, r.iso3, r.known_name, r.distance, r.likeness))
    assert got == {key: suggested(key[1], countries) or [(None,) * 5] for key in names}
    assert any(rows[0][1] for rows in got.values())


def two_stage(x: np.ndarray, z: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimates and standard errors by projecting the dense design on the instruments."""
    explained = z @ np.linalg.lstsq(z, x, rcond=1e-10)[0]
    beta = np.linalg.lstsq(explained, y, rcond=1e-10)[0]
    resid = y - x @ beta
    free = len(y) - np.linalg.matrix_rank(explained, tol=1e-7 * np.linalg.norm(explained, 2))
    return beta, np.sqrt(resid @ resid / free * np.diag(np.linalg.pinv(explained.T @ explained, rcond=1e-12)))


def test_instrumented_share_regression(spark, tables):
    root, t = tables
    s = B.shares(B.panel(t, B.holdings(t)))
    g = t["gravity_pairs"]
    before = pd.DataFrame({"investor": g.iso3_o, "issuer": g.iso3_d, "year": g.year + 2})
    for column, raw in (("gdp_before", g.gdp_d), ("gdp_cap_before", g.gdpcap_d)):
        before[column] = np.log(raw.where(raw > 0).astype(float))
    s = s[B.sample_mask(s)].merge(before, on=["investor", "issuer", "year"])
    s = s[s.gdp_before.notna() & s.gdp_cap_before.notna()]
    dummies = np.column_stack([pd.get_dummies(s[e]).to_numpy(float) for e in ("investor", "year")])
    x, instruments = (s[c].to_numpy(float) for c in (B.REGRESSORS, ["dist", "comlang", "gdp_before", "gdp_cap_before"]))
    y = s.ln_shares.to_numpy(float)
    # Centred columns keep the dense version accurate; the effects absorb the means.
    x, instruments = x - x.mean(axis=0), instruments - instruments.mean(axis=0)
    design = np.hstack([x, dummies])
    beta, errors = two_stage(design, np.hstack([instruments, dummies]), y)
    plain = np.linalg.lstsq(design, y, rcond=1e-10)[0]
    got = {r.term: r for r in Q.instrumented_share_regression(spark, root).collect()}
    for i, term in enumerate(B.REGRESSORS):
        assert got[term].estimate == pytest.approx(beta[i], rel=1e-6)
        assert got[term].std_error == pytest.approx(errors[i], rel=1e-6)
        assert got[term].plain_estimate == pytest.approx(plain[i], rel=1e-6)
    assert got["gdp"].first_stage_f > 10 and got["dist"].first_stage_f is None


def test_instruments_remove_a_known_bias(spark):
    rng = np.random.default_rng(5)  # made-up rows: y = 3 + 2 x + effect + error, and the error moves x too
    n = 20_000
    group, z, error = rng.integers(0, 4, n), rng.normal(size=n), rng.normal(size=n)
    x = z + error + rng.normal(size=n) + 7
    rows = pd.DataFrame({"g": group, "z": z, "flat": 1.0, "x": x, "y": 3 + 2 * x + group + 2 * error})
    df = spark.createDataFrame(rows)
    got = {r.term: r for r in instrumented_fit(spark, df, "y", ["x"], {"x": "z"}, ["g"], F.lit(True)).collect()}
    assert got["x"].estimate == pytest.approx(2, abs=5 * got["x"].std_error) and got["x"].std_error < 0.03
    assert got["x"].plain_estimate > 2.5
    # The last group is the base: intercept 3 + 3, and group 0 lies 3 below it.
    assert got["(Intercept)"].estimate == pytest.approx(6, abs=0.5) and got["g_0"].estimate == pytest.approx(-3, abs=0.2)
    assert got["g_3"].estimate is None
    useless = instrumented_fit(spark, df, "y", ["x"], {"x": "flat"}, ["g"], F.lit(True)).where("term = 'x'").first()
    assert useless.estimate is None and useless.first_stage_f is None and useless.plain_estimate > 2.5
