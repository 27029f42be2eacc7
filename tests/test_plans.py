"""Plan checks: pushdown, pruning, no Python per row, no nested loops over facts."""

from __future__ import annotations

from crossfolio.plans import shares
from crossfolio.study import Study


def plan_text(df) -> str:
    """The formatted physical plan, scan metadata in full."""
    df.createOrReplaceTempView("plan_under_test")
    return df.sparkSession.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").first()[0]


def test_survey_filters_and_columns_reach_the_scan(spark, tiny_root):
    study = Study(spark, tiny_root)
    text = plan_text(study.analysed_holdings)
    assert "EqualTo(indicator_code,I_A_D_T_T_BP6_USD)" in text
    assert "EqualTo(attribute,Value)" in text
    survey_scan = text[text.index("PushedFilters: [IsNotNull(attribute)"):]
    scan_schema = survey_scan[survey_scan.index("ReadSchema: struct<"):].split(">", 1)[0]
    assert "x2002" in scan_schema and "x2019" in scan_schema
    assert "x2001" not in scan_schema and "x2020" not in scan_schema
    # Countries are resolved by code and name, so their names are read; no other name is.
    for column in ("indicator_name", ",sector_name", "counterpart_sector_name"):
        assert column not in scan_schema, column


def test_fact_plan_has_no_python_and_no_nested_loop(spark, tiny_root):
    study = Study(spark, tiny_root)
    text = plan_text(study.panel)
    for node in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in text, node


def test_name_patterns_join_only_distinct_names(spark, tiny_root):
    study = Study(spark, tiny_root)
    from crossfolio.plans import ingest

    text = plan_text(ingest.country_crosswalk(study.survey, study.economies))
    assert "BroadcastNestedLoopJoin" in text
    nested = text[text.index("BroadcastNestedLoopJoin"):]
    assert "HashAggregate" in nested  # the distinct (code, name) pairs feed the regex join


def test_windows_are_partitioned(spark, tiny_root):
    study = Study(spark, tiny_root)
    text = plan_text(shares.portfolio_shares(study.panel))
    windows = [line for line in text.splitlines() if line.startswith("Arguments:") and "windowspecdefinition" in line]
    assert windows and all("windowspecdefinition(investor" in line for line in windows)


def test_results_do_not_depend_on_partition_count(spark, tiny_root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(tuple(r) for r in Study(spark, tiny_root).bilateral.collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(tuple(r) for r in Study(spark, tiny_root).bilateral.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(few) == len(many)
    for a, b in zip(few, many):
        assert a[:3] == b[:3] and abs(a[3] - b[3]) <= 1e-9 * max(1.0, abs(a[3]))


def test_cell_audit_matches_the_number_pattern_once(spark, tiny_root):
    from crossfolio.plans.ingest import survey_cell_audit

    text = plan_text(survey_cell_audit(Study(spark, tiny_root).survey))
    assert text.count("RLIKE") == 1


def test_csv_files_are_split_over_tasks(spark, tmp_path):
    # Made-up exports: one file large enough for several tasks.
    rows = spark.range(20_000).selectExpr("id as imf_code", "'AAA' as iso3", "concat('Country, ', id) as name", "cast(null as string) as name_pattern")
    rows.coalesce(1).write.option("header", True).csv(f"{tmp_path}/economies.csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
        split, whole = (Study(spark, str(tmp_path), csv=True, multi_line=m).economies for m in (False, True))
        tasks = lambda df: df.selectExpr("spark_partition_id()").distinct().count()
        assert tasks(split) > 1 == tasks(whole) and split.exceptAll(whole).count() == 0 and split.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
