"""Properties the pipeline must keep whatever the data: totals, shares and residual sums."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from crossfolio.plans import model, panel, whatif
from crossfolio.study import Study


@pytest.fixture(scope="module")
def study(spark):
    from tests.conftest import data_dir

    return Study(spark, f"{data_dir()}/sf0.01")


def test_bucketing_keeps_the_filtered_total(study):
    """Pooling non-members as OTH moves holdings between keys but never changes a year's total."""
    kept = study.analysed_holdings.where(
        F.col("year").between(panel.FIRST_YEAR, panel.LAST_YEAR) & F.col("counterpart_iso3").isNotNull()
    )
    before = {r["year"]: r["t"] for r in kept.groupBy("year").agg(F.sum("holding").alias("t")).collect()}
    after = {r["year"]: r["t"] for r in study.bilateral.groupBy("year").agg(F.sum("holding").alias("t")).collect()}
    assert before and set(before) == set(after)
    for year, total in before.items():
        assert math.isclose(after[year], total, rel_tol=1e-9, abs_tol=1e-6), year


def test_shares_sum_to_one(study):
    """Every investor-year with non-zero wealth spreads it fully over its issuers, OTH included."""
    sums = (
        study.shares()
        .where(F.col("wealth") != 0)
        .groupBy("investor", "year")
        .agg(F.sum("share").alias("s"))
        .collect()
    )
    assert sums
    for r in sums:
        assert math.isclose(r["s"], 1.0, rel_tol=1e-9, abs_tol=1e-9), (r["investor"], r["year"], r["s"])


@pytest.mark.parametrize("effects", [model.EFFECTS, model.EFFECTS_WITH_ISSUER])
def test_residuals_sum_to_zero_within_each_effect_level(study, effects):
    """With an intercept and a dummy per level, the residuals of every level sum to zero."""
    shares = study.shares()
    fit = model.fit_share_regression(shares, effects)
    fitted = model.fitted_log_shares(shares, fit)
    scale = fitted.agg(F.max(F.abs("ln_shares")).alias("m")).first()["m"]
    for effect in effects:
        for r in fitted.groupBy(effect).agg(F.sum("resid").alias("s"), F.count(F.lit(1)).alias("n")).collect():
            assert abs(r["s"]) <= 1e-7 * scale * r["n"], (effect, r[effect], r["s"])


def test_empty_overlay_changes_nothing(study):
    shares = study.shares()
    empty = study.relocated_distances.where(F.lit(False))
    moved = whatif.relocate(shares, empty)
    assert moved.columns == shares.columns
    assert moved.exceptAll(shares).count() == 0 and shares.exceptAll(moved).count() == 0
