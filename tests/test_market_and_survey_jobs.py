"""Clearing rates, look-through, bands, elasticities, breaks and revisions against plain versions."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crossfolio import queries as Q
from crossfolio.plans import bands, blocs, breaks, clearing, lookthrough, revisions
from crossfolio.plans.model import in_sample
from crossfolio.session import work_dir
from crossfolio.study import Study
from tests import bruteforce as B
from tests.compare import assert_frames_match
from tests.conftest import data_dir

KEYS = ["investor", "issuer", "year"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    root = f"{data_dir()}/{request.param}"
    t = B.load(root)
    return root, t, B.holdings(t)


def pair_sums(h):
    h = h[(h.indicator == B.DEBT) & (h.sector == "T") & (h.counterpart_sector == "T") & h.country_iso3.notna() & h.counterpart_iso3.notna()]
    return h.groupby(["country_iso3", "counterpart_iso3", "year"]).holding.sum().to_dict()


def test_clearing_rates_balance_demand_and_supply(spark, tables):
    root, t, h = tables
    s = B.shares(B.panel(t, h), "outside")
    fit = B.ols(s)
    s["attraction"] = B.predict(s, fit)
    response = sum(fit["estimate"][r] or 0.0 for r in ("gdp", "gdp_cap"))
    summary = B.fx_summary(B.implied(s, fit)).set_index(["issuer", "year"]).fx
    held = s[B.sample_mask(s) & (s.holding > 0) & (s.base > 0)]
    got = {(r.issuer, r.year): r for r in Q.market_clearing_fx(spark, root).collect()}
    assert set(got) == set(zip(held.issuer, held.year)) and got
    wanted, demand = defaultdict(float), defaultdict(float)
    for (_, year), own in held.groupby(["investor", "year"]):
        pull = [math.exp(a) * got[i, year].rate_factor ** response for a, i in zip(own.attraction, own.issuer)]
        wealth = own.base.iloc[0] + own.holding.sum()
        for issuer, p, holding in zip(own.issuer, pull, own.holding):
            wanted[issuer, year] += wealth * p / (1 + sum(pull))
            demand[issuer, year] += holding
    for key, r in got.items():
        assert r.demand == pytest.approx(demand[key]) and r.rate_factor * r.demand == pytest.approx(wanted[key], rel=1e-7)
        fx = None if B.missing(summary[key]) else summary[key]
        assert r.fx == pytest.approx(fx) and r.clearing_fx == (None if fx is None else pytest.approx(fx * r.rate_factor))


@pytest.mark.parametrize("response", [-3.0, 0.0, 0.4, 0.97])
def test_clearing_converges_for_strong_responses(response):
    rng = np.random.default_rng(1)
    investor, issuer = (a.ravel() for a in np.meshgrid(range(30), range(9)))
    pull, wealth, demand = rng.lognormal(0, 3, 270), rng.lognormal(0, 2, 30), rng.lognormal(0, 2, 9)
    r = clearing.clearing_factors(investor, issuer, pull, wealth, demand, response)
    moved = pull * r[issuer] ** response
    wanted = np.bincount(issuer, (wealth / (1 + np.bincount(investor, moved)))[investor] * moved)
    assert wanted == pytest.approx(r * demand, rel=1e-8)


def look_through(sums: dict, havens: set) -> dict:
    """Final holdings by passing on what lies in havens, a few thousand times."""
    held = defaultdict(dict)
    for (a, b, year), v in sums.items():
        if v > 0:
            held[a, year][b] = v
    found = {}
    for (investor, year), own in held.items():
        if investor in havens:
            continue
        leads = {h for h in havens if set(held.get((h, year), {})) - havens}
        while further := {h for h in havens - leads if set(held.get((h, year), {})) & leads}:
            leads |= further
        final, moving = defaultdict(float), dict(own)
        for _ in range(3000):
            passed = defaultdict(float)
            for place, v in moving.items():
                if place not in leads:
                    final[place] += v
                elif v > 1e-13 * sum(own.values()):
                    total = sum(held[place, year].values())
                    for b, w in held[place, year].items():
                        passed[b] += v * w / total
            moving = passed
        for issuer in set(own) | set(final):
            found[investor, issuer, year] = own.get(issuer, 0.0), final.get(issuer, 0.0)
    return found


def test_haven_look_through(spark, tables):
    root, t, h = tables
    expected = look_through(pair_sums(h), set(B.groups(t).query("grp == 'tax_haven'").iso3))
    rows = [(*k, *v) for k, v in expected.items()]
    cols = [*KEYS, "direct_holding", "final_holding"]
    got = Q.haven_look_through(spark, root)
    assert got.columns == cols
    assert_frames_match(got, pd.DataFrame(rows, columns=cols), KEYS, cols, rel=1e-7, abs_tol=1e-2)


def test_havens_that_hold_each_other(spark):
    # Made-up holdings: X and Y hold each other and, in part, a country; Z and W only each other.
    sums = {("A", "X", 1): 8.0, ("A", "Z", 1): 4.0, ("A", "V", 1): 2.0, ("A", "A", 1): -1.0, ("X", "Y", 1): 1.0, ("X", "X", 1): 1.0,
            ("Y", "X", 1): 3.0, ("Y", "B", 1): 1.0, ("Y", "Z", 1): 1.0, ("Z", "W", 1): 5.0, ("W", "Z", 1): 5.0, ("W", "C", 1): 0.0}
    pairs = spark.createDataFrame([(*k, v) for k, v in sums.items()], "investor string, issuer string, year int, holding double")
    havens = spark.createDataFrame([(x,) for x in "XYZWVX"], "iso3 string")
    got = {tuple(r[:3]): tuple(r[3:]) for r in lookthrough.haven_look_through(pairs, havens).collect()}
    assert got == {k: pytest.approx(v) for k, v in look_through(sums, set("XYZWV")).items()}
    assert got["A", "Z", 1] == pytest.approx((4.0, 8.0)) and got["A", "B", 1] == pytest.approx((0.0, 4.0))
    assert lookthrough.haven_look_through(pairs.limit(0), havens).count() == 0


def test_drawn_rates_equal_a_panel_of_separate_investors(spark, tiny_root):
    t = B.load(tiny_root)
    p = B.panel(t)
    study = Study(spark, tiny_root)
    drawn = bands.DrawnPanel(study.shares().withColumn("sampled", in_sample()).toPandas())
    for seed in range(3):
        weights = drawn.choice(seed)
        parts = [
            p[p.investor == name].assign(investor=name if name == B.OTH else f"{name}{i}")
            for name, times in zip(drawn.names, weights)
            for i in range(int(times))
        ]
        s = B.shares(pd.concat(parts, ignore_index=True))
        expected = {(r.issuer, r.year): r.pred_fx for r in B.fx_summary(B.implied(s, B.ols(s))).itertuples()}
        got = dict(zip(drawn.cells, drawn.implied(weights)))
        for key, value in got.items():
            want = expected.get(key)
            assert math.isnan(value) if B.missing(want) else value == pytest.approx(want, rel=1e-6, abs=1e-12)


def test_bands_hold_new_draws(spark, tiny_root):
    study = Study(spark, tiny_root)
    got = Q.implied_fx_confidence_bands(spark, tiny_root).toPandas()
    assert list(got.columns) == ["issuer", "year", "pred_fx", "pred_fx_low", "pred_fx_high"]
    assert len(got) == Q.implied_fx_summary(spark, tiny_root).count()
    drawn = bands.DrawnPanel(study.shares().withColumn("sampled", in_sample()).toPandas())
    new = dict(zip(drawn.cells, np.stack([drawn.implied(drawn.choice(10**6 + i)) for i in range(2000)]).T))
    for r in got.itertuples():
        values = new[r.issuer, r.year][~np.isnan(new[r.issuer, r.year])]
        assert math.isnan(r.pred_fx_low) == (len(values) == 0)
        for bound, q in ((r.pred_fx_low, 0.05), (r.pred_fx_high, 0.95)):
            if len(values) > 500:
                slack = 1e-9 * abs(bound)
                assert (values < bound - slack).mean() <= q + 0.05 and (values <= bound + slack).mean() >= q - 0.05


def test_fx_elasticity_equals_a_dense_fit(spark, tables):
    root, t, h = tables
    sums = pd.DataFrame([(*k, v) for k, v in pair_sums(h).items()], columns=[*KEYS, "holding"])
    rates = B.fx(t)
    panel = sums.merge(B.gravity(t)[[*KEYS, "gdp"]], on=KEYS).merge(rates[rates.issuer.notna()], on=["issuer", "year"])
    panel = panel[(panel.holding > 0) & panel.gdp.notna() & panel.fx.notna()].astype({"gdp": float, "fx": float})
    effects = [pd.get_dummies(panel.investor + panel[c].astype(str)).to_numpy(dtype=float) for c in ("issuer", "year")]
    dummies = np.hstack(effects)
    values = np.column_stack([np.log(panel.fx), panel.gdp, np.log(panel.holding)])
    rest = values - dummies @ np.linalg.lstsq(dummies, values, rcond=1e-11)[0]
    x, y = rest[:, :2], rest[:, 2]
    inverse = np.linalg.inv(x.T @ x)
    estimate = inverse @ x.T @ y
    scores = pd.DataFrame(x * (y - x @ estimate)[:, None]).groupby(panel.issuer.values).sum().to_numpy()
    errors = np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse))
    got = {r.term: r for r in Q.holdings_fx_elasticity(spark, root).collect()}
    for i, term in enumerate(("ln_fx", "gdp")):
        assert got[term].n_obs == len(panel)
        assert (got[term].estimate, got[term].std_error) == (pytest.approx(estimate[i], rel=1e-6), pytest.approx(errors[i], rel=1e-5))


def test_terms_that_effects_explain_have_no_estimate(spark):
    from crossfolio.plans.elasticity import holdings_fx_elasticity

    # Made-up panel: the rate never changes, so pair effects explain it.
    rows = [(a, b, y, math.sin(i), float(ord(b)), math.cos(3.0 * i)) for i, (a, b, y) in enumerate(itertools.product("AB", "CDE", range(5)))]
    panel = spark.createDataFrame(rows, "investor string, issuer string, year int, ln_holding double, ln_fx double, gdp double")
    fx, gdp = holdings_fx_elasticity(spark, panel).orderBy(F.desc("term")).collect()
    assert (fx.estimate, fx.std_error, fx.n_obs) == (None, None, 30) and gdp.estimate is not None and gdp.std_error > 0
    assert [tuple(r) for r in holdings_fx_elasticity(spark, panel.limit(0)).collect()] == [("ln_fx", None, None, 0), ("gdp", None, None, 0)]


def cost_of(cuts, x, y):
    total = 0.25 * (len(cuts) - 2)
    for a, b in zip(cuts, cuts[1:]):
        line = np.polyfit(x[a:b] - x[a], y[a:b], 1) if b - a > 1 else [0.0, y[a]]
        total += ((np.polyval(line, x[a:b] - x[a]) - y[a:b]) ** 2).sum()
    return total


def check_segments(own, x, y):
    """The segments describe lines that no other cutting beats."""
    sizes = [r.n_values for r in own]
    cuts = np.cumsum([0, *sizes])
    assert cuts[-1] == len(x) and [r.segment for r in own] == list(range(1, len(own) + 1))
    if len(x) <= 11:
        inner = range(3, len(x) - 2)
        ways = [c for k in range(3) for c in itertools.combinations(inner, k) if all(b - a >= 3 for a, b in zip((0, *c), (*c, len(x))))] or [()]
        assert cost_of(cuts, x, y) <= min(cost_of((0, *c, len(x)), x, y) for c in ways) + 1e-9
    before = None
    for r, a, b in zip(own, cuts, cuts[1:]):
        assert (r.first_year, r.last_year) == (x[a], x[b - 1])
        slope, start = np.polyfit(x[a:b] - x[a], y[a:b], 1) if b - a > 1 else (None, y[a])
        assert r.growth == (None if slope is None else pytest.approx(slope, abs=1e-8))
        assert r.shift == (None if before is None else pytest.approx(start - before(x[a]), abs=1e-7))
        before = lambda year, slope=slope, start=start, first=x[a]: start + (slope or 0.0) * (year - first)


def test_series_breaks(spark, tables):
    root, t, h = tables
    series = defaultdict(lambda: defaultdict(set))
    for r in h[h.holding > 0].itertuples():
        series[r.country_code, r.counterpart_country_code, r.indicator, r.sector, r.counterpart_sector][r.year].add(r.holding)
    got = defaultdict(list)
    for r in Q.survey_series_breaks(spark, root).orderBy("segment").collect():
        got[tuple(r[:5])].append(r)
    assert set(got) == set(series) and any(len(v) > 1 for v in got.values())
    for key in sorted(series, key=str)[:400]:
        x = np.array(sorted(series[key]))
        check_segments(got[key], x, np.log([np.mean(list(series[key][y])) for y in x]))


def test_series_values_parse_the_survey_once(spark, tiny_root):
    survey = Study(spark, tiny_root).survey
    read_later = breaks.series_values(survey).inputFiles()
    assert read_later and not set(read_later) & set(survey.inputFiles())


def survey_of(spark, rows):
    """A survey of made-up rows: country code, attribute, x2001 and x2002."""
    ids = "country_code string, attribute string, x2001 string, x2002 string"
    rest = [F.lit(v).cast("string").alias(c) for c, v in {"counterpart_country_code": "9", "indicator_code": "I", "sector_code": "T", "counterpart_sector_code": None}.items()]
    return spark.createDataFrame(rows, ids).select("*", *rest)


def test_series_values_are_means_of_distinct_values(spark):
    rows = [("1", "Value", "5", "C"), ("2", "Value", "4", "7"), ("2", "Value", "8", "7"), ("1", "Status", "99", "99")]
    rows += [(None, "Value", v, w) for v, w in [("3", None), ("3", "-1"), ("6", "0"), (" 12 ", "2")]]
    rows += [("4", "Value", "6", "n.a.")] * 3 + [("5", "Value", None, "")] + [("6", "Value", "1e308", "1")] * 2
    got = {r.country_code: (r.x2001, r.x2002) for r in breaks.series_values(survey_of(spark, rows)).collect()}
    assert got == {"1": (5, None), "2": (6, 7), None: (7, 2), "4": (6, None), "5": (None, None), "6": (1e308, 1)}


def counted(df):
    """``df`` with an accumulator of the rows that Spark reads from it."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), read


def test_series_of_two_rows_need_one_pass(spark):
    survey, read = counted(survey_of(spark, [(str(i % 30), "Value", str(i + 1), "2") for i in range(60)]))
    series = breaks.series_values(survey)
    assert series.count() == 30 and read.value == 60
    assert "Join" not in series._jdf.queryExecution().optimizedPlan().toString()


def test_best_cuts_of_short_series():
    rng = np.random.default_rng(5)
    for size in range(1, 12):
        x = np.sort(np.stack([rng.choice(20, size, replace=False) for _ in range(12)]), axis=1) + 2001
        y = rng.normal(0, 1, (12, size)) + 3 * (np.arange(size) > size // 2)
        which, *columns = breaks.segments_of(x, y)
        names = ["segment", "first_year", "last_year", "n_values", "growth", "shift"]
        rows = pd.DataFrame(dict(zip(names, columns)), dtype=object).astype({"segment": int, "n_values": int})
        rows = rows.where(rows.notna(), None)
        for i in range(12):
            check_segments(list(rows[which == i].itertuples()), x[i], y[i])


def test_revision_leaves_the_store_as_a_rebuild_would(spark, tiny_root):
    study = Study(spark, tiny_root)
    after = study.survey
    # Made-up first release: some rows are missing, some repeated, some have other amounts.
    kind = F.pmod(F.xxhash64(*after.columns), F.lit(5))
    copies = F.when(kind == 0, F.array()).when(kind == 1, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
    before = after.withColumn("x2010", F.when(kind == 2, "123456789012.25").when(kind == 3, "1e300").otherwise(F.col("x2010")))
    before = before.withColumn("_copy", F.explode(copies)).drop("_copy")
    store = f"{work_dir(spark)}/test-releases"
    found = revisions.apply_revision(store, before, after, study.crosswalk, study.groups)
    again = revisions.apply_revision(store, before, after, study.crosswalk, study.groups)
    assert found.exceptAll(again).count() == 0 == again.exceptAll(found).count()
    assert found.inputFiles() == again.inputFiles()
    whole = B.bilateral(B.load(tiny_root))
    changed = found.where("holding is not null").select(*KEYS, "holding")
    big = whole.holding.abs().max()
    assert_frames_match(changed, whole, KEYS, [*KEYS, "holding"], rel=1e-12, abs_tol=1e-12 * big if big < 1 else 1e-6)
    assert found.where("first_holding is null").count() > 0


def test_revision_reads_each_release_once(spark, tiny_root):
    study = Study(spark, tiny_root)
    (before, read_before), (after, read_after) = counted(study.survey.where("country_code > '2'")), counted(study.survey)
    found = revisions.apply_revision(f"{work_dir(spark)}/test-one-pass", before, after, study.crosswalk, study.groups)
    assert found.count() and read_before.value == study.survey.where("country_code > '2'").count() and read_after.value == study.survey.count()


def test_amounts_can_be_withdrawn_without_a_trace(spark):
    schema = "investor string, issuer string, year int, amount decimal(38,6), rest double, cells long"
    from decimal import Decimal as D

    stored = spark.createDataFrame([("A", "B", 1, D("1e15"), 0.0, 2), ("A", "C", 1, D(5), 0.0, 1), ("A", "D", 1, D(0), 0.0, 1)], schema)
    changes = spark.createDataFrame([("A", "B", 1, D("-999999999999999.9"), 0.0, -1), ("A", "C", 1, D(-5), 0.0, -1)], schema)
    assert sorted(map(tuple, revisions.holdings_of(revisions.updated(stored, changes)).collect())) == [("A", "B", 1, 0.1), ("A", "D", 1, 0.0)]


def partitions(n: int):
    """All ways to put ``n`` countries into blocs."""
    found = [[0]]
    for _ in range(n - 1):
        found = [p + [b] for p in found for b in range(max(p) + 2)]
    return map(np.array, found)


def modularity(weights: np.ndarray, bloc) -> float:
    """The definition by sums over blocs rather than pairs."""
    total, strength = weights.sum(), weights.sum(axis=1)
    inside = [(weights[np.ix_(bloc == b, bloc == b)].sum(), strength[bloc == b].sum()) for b in set(bloc)]
    return sum(w / total - (s / total) ** 2 for w, s in inside)


@pytest.mark.parametrize("seed", range(8))
def test_blocs_are_the_best_of_all_groupings(seed):
    rng = np.random.default_rng(seed)
    planted = rng.permutation([0, 0, 0, 1, 1, 1, 2, 2])
    weights = np.triu(rng.lognormal(0, 0.3, (8, 8)) * np.where(planted[:, None] == planted, 10, 1), 1)
    weights += weights.T
    found = blocs.grouped(blocs.modularity_terms(weights))
    assert modularity(weights, found) == pytest.approx(max(modularity(weights, p) for p in partitions(8)))
    assert ((found[:, None] == found) == (planted[:, None] == planted)).all()


def test_holdings_blocs_cannot_be_improved(spark, tables):
    root, _, h = tables
    ties = defaultdict(dict)
    for (a, b, year), v in pair_sums(h).items():
        if v > 0 and a != b:
            for pair in ((a, b), (b, a)):
                ties[year][pair] = ties[year].get(pair, 0.0) + v
    got = Q.holdings_blocs(spark, root).toPandas()
    assert len(got) and not got.duplicated(["country", "year"]).any()
    assert set(got.year) == set(ties)
    for year, rows in got.groupby("year"):
        names = sorted({a for a, _ in ties[year]})
        rows = rows.set_index("country")
        assert sorted(rows.index) == names
        rows = rows.loc[names]
        weights = np.array([[ties[year].get((a, b), 0.0) for b in names] for a in names])
        bloc = pd.factorize(rows.bloc)[0]
        best = modularity(weights, bloc)
        assert rows.modularity.to_numpy() == pytest.approx(best)
        assert rows.holdings.to_numpy() == pytest.approx(weights.sum(axis=1))
        inside = (weights * (bloc[:, None] == bloc)).sum(axis=1)
        assert rows.inside_share.to_numpy() == pytest.approx(inside / weights.sum(axis=1))
        for leader, members in rows.groupby("bloc"):
            assert (members.bloc_size == len(members)).all()
            assert members.holdings[leader] == members.holdings.max()
        for i, b in itertools.product(range(len(names)), range(bloc.max() + 2)):
            moved = bloc.copy()
            moved[i] = b
            assert modularity(weights, moved) <= best + 1e-9
        for a, b in itertools.combinations(range(bloc.max() + 1), 2):
            assert modularity(weights, np.where(bloc == b, a, bloc)) <= best + 1e-9
