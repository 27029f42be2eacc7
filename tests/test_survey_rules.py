"""Number cells, headers, exports and written tables at their edges."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from crossfolio import queries as Q
from crossfolio.functions.names import clean_names
from crossfolio.functions.numeric import is_number_text, parse_number
from crossfolio.operators import quantiles
from crossfolio.operators.regression import fit_fixed_effects
from crossfolio.plans import ingest, run
from crossfolio.session import materialize, remove_stages, tables_dir
from crossfolio.sources.sink import read_built, write_table
from crossfolio.sources.survey import read_survey_csv
from crossfolio.study import Study


def test_number_cells_never_abort_or_turn_infinite(spark):
    cells = ["12", " -1.5e3 ", "7.", "-.5E1", "7\x85", "7 ", "1e999", "-1e999", ".", "C", "", None, "nan", "Infinity"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    rows = df.select("i", parse_number("cell").alias("n"), is_number_text("cell").alias("is")).sort("i").collect()
    assert [r.n for r in rows] == [12.0, -1500.0, 7.0, -5.0] + [None] * 10
    assert [r["is"] for r in rows] == [True] * 4 + [False] * 10


def test_codes_with_leading_zeros(spark):
    df = spark.createDataFrame([("0" * 20 + "7",), (" 12 ",), ("9" * 30,), ("1x",), ("5\x85",)], "code string")
    assert [r[0] for r in df.select(ingest.integer_code(F.col("code"))).collect()] == [7, 12, None, None, None]


def test_clean_headers_are_unique():
    assert clean_names(["Country Name", "country_name", "country_name_2", "2002"]) == [
        "country_name",
        "country_name_2",
        "country_name_2_2",
        "x2002",
    ]


def test_exports_with_different_years_keep_their_years(spark):
    folder = tempfile.mkdtemp()
    for name, text in {
        "a.csv": "Country Name,2001,2002\nX,1,2\n",
        "b.csv": "2003,Country Name,2002\n30,Y,20\n",
    }.items():
        with open(os.path.join(folder, name), "w") as out:
            out.write(text)
    df = read_survey_csv(spark, folder).select("country_name", "x2001", "x2002", "x2003")
    assert sorted(map(tuple, df.collect())) == [("X", "1", "2", None), ("Y", None, "20", "30")]


def test_rewritten_table_keeps_earlier_frames_readable(spark):
    path = f"{tempfile.mkdtemp()}/table"
    first = write_table(spark.range(3), path)
    write_table(spark.range(5), path)
    os.makedirs(f"{path}/99999999999999999999-unfinished")
    assert (first.count(), read_built(spark, path).count()) == (3, 5)


def test_table_folder_depends_on_the_input_alone(spark, monkeypatch):
    one = tables_dir(spark, "hdfs://nn/study/")
    monkeypatch.chdir(tempfile.mkdtemp())
    assert tables_dir(spark, "hdfs://nn/study") == one


def test_survey_is_scanned_once_for_the_crosswalk(spark, tiny_root):
    pairs = ingest.survey_economies(Study(spark, tiny_root).survey)
    assert pairs._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_years_become_rows_after_the_aggregation(spark, tiny_root):
    plan = Study(spark, tiny_root).bilateral._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.index("Aggregate") and plan.count("Expand") == 1


def test_nearly_collinear_regressor_is_kept_and_a_copy_dropped(spark):
    rng = np.random.default_rng(3)
    x, noise = rng.normal(size=400), rng.normal(size=400)
    rows = [(float(a), float(a + 1e-5 * e), float(a + 1e-9 * e), float(2 * a + 1e-2 * e), int(i % 3)) for i, (a, e) in enumerate(zip(x, noise))]
    df = spark.createDataFrame(rows, "x double, near double, same double, y double, g int")
    kept = fit_fixed_effects(df, "y", ["x", "near"], ["g"], F.lit(True))
    assert math.isclose(kept.estimate["near"], 1000, rel_tol=1e-3)
    assert fit_fixed_effects(df, "y", ["x", "same"], ["g"], F.lit(True)).estimate["same"] is None


def test_level_without_sample_rows_has_no_prediction(spark):
    rows = [(float(i), float(i * i % 7), "ab"[i % 2], True) for i in range(12)] + [(1.0, 1.0, "c", False)]
    df = spark.createDataFrame(rows, "x double, y double, g string, keep boolean")
    fit = fit_fixed_effects(df, "y", ["x"], ["g"], F.col("keep"))
    got = df.select("g", fit.predict().alias("p")).distinct().collect()
    assert all((r.p is None) == (r.g == "c") for r in got)


def test_exact_quantiles_narrow_to_few_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "FEW", 10)
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.normal(size=3000), np.zeros(2000), rng.exponential(size=1000) * 1e9])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = quantiles.exact_quantiles(df, "v", probs, accuracy=50)
    assert np.allclose([got[p] for p in probs], np.quantile(values, probs), rtol=1e-12)


def test_full_run_writes_what_each_query_returns(spark, tiny_root):
    summary = Q.full_analysis_run(spark, tiny_root)
    folder = tables_dir(spark, tiny_root)
    written = lambda name: read_built(spark, run.table_path(folder, name))
    rows = lambda df: sorted([tuple(f"{v:.6e}" if isinstance(v, float) else str(v) for v in r) for r in df.collect()])
    assert rows(summary) == rows(written("implied_fx")) == rows(Q.implied_fx_summary(spark, tiny_root))
    for name, query in {
        "crosswalk": Q.country_crosswalk,
        "fx": Q.build_year_end_fx,
        "panel": Q.merged_panel,
        "shares": Q.portfolio_shares,
        "whatif_inflows": Q.whatif_inflows,
    }.items():
        table, own = written(name), query(spark, tiny_root)
        shared = [c for c in own.columns if c in table.columns]
        assert rows(table.select(shared)) == rows(own.select(shared)), name
    again = Q.full_analysis_run(spark, tiny_root)
    assert rows(again) == rows(summary)


def test_share_gap_sums_to_one_per_class(spark, tiny_root):
    gap = Q.debt_equity_share_gap(spark, tiny_root)
    assert gap.columns == ["investor", "issuer", "year", "debt_share", "equity_share", "share_gap"]
    assert gap.count() == gap.select("investor", "issuer", "year").distinct().count()
    for row in gap.groupBy("investor", "year").agg(F.sum("debt_share").alias("d"), F.sum("equity_share").alias("e")).collect():
        assert all(v is None or math.isclose(v, 1, rel_tol=1e-9) for v in (row.d, row.e))
    bad = gap.where("share_gap is null and debt_share is not null and equity_share is not null")
    assert bad.count() == 0


def test_stage_folders_are_removed(spark):
    frame = materialize(spark.range(3))
    path = frame.inputFiles()[0].removeprefix("file://")
    assert os.path.exists(path)
    remove_stages()
    assert not os.path.exists(path)
    with pytest.raises(Exception):
        frame.collect()
