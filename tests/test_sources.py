"""Sources and sinks: CSV readers, the overwrite-only sink, the survey stream."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crossfolio.plans import ingest
from crossfolio.sources.sink import write_table
from crossfolio.sources.survey import read_survey, read_survey_csv
from crossfolio.sources.tables import Inputs
from crossfolio.streaming import ingest_survey_stream

RAW_HEADERS = {
    "country_name": "Country Name",
    "country_code": "Country Code",
    "indicator_name": "Indicator Name",
    "indicator_code": "Indicator Code",
    "sector_name": "Sector Name",
    "sector_code": "Sector Code",
    "counterpart_sector_name": "Counterpart Sector Name",
    "counterpart_sector_code": "Counterpart Sector Code",
    "counterpart_country_name": "Counterpart Country Name",
    "counterpart_country_code": "Counterpart Country Code",
    "attribute": "Attribute",
}


def scratch() -> str:
    return tempfile.mkdtemp(prefix="crossfolio-src-", dir="/tmp")


def export_csv(survey: pd.DataFrame, folder: str, parts: int = 2) -> list[str]:
    """Writes the survey as CSV exports with raw headers ('Country Name', '2002', ...)."""
    renamed = survey.rename(columns={c: RAW_HEADERS.get(c, c[1:] if c.startswith("x") else c) for c in survey.columns})
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"export_{i}.csv")
        renamed.iloc[i::parts].to_csv(path, index=False)
        paths.append(path)
    return paths


def holdings_summary(df):
    return sorted(
        tuple(r)
        for r in df.groupBy("country_code", "counterpart_country_code", "indicator", "year")
        .agg(F.count(F.lit(1)).alias("n"), F.round(F.sum("holding"), 2).alias("s"))
        .collect()
    )


def test_csv_survey_matches_parquet(spark, tiny_root):
    survey_pd = pd.read_parquet(f"{tiny_root}/portfolio_survey.parquet")
    folder = scratch()
    export_csv(survey_pd, folder)
    from_csv = read_survey_csv(spark, folder)
    from_parquet = read_survey(spark, f"{tiny_root}/portfolio_survey.parquet")
    assert from_csv.columns == from_parquet.columns
    crosswalk = ingest.country_crosswalk(from_parquet, Inputs(spark, tiny_root).economies())
    assert holdings_summary(ingest.build_holdings(from_csv, crosswalk)) == holdings_summary(
        ingest.build_holdings(from_parquet, crosswalk)
    )


def test_sink_overwrites(spark):
    path = os.path.join(scratch(), "table")
    write_table(spark.range(5).withColumn("year", F.lit(2002)), path, partition_by=["year"])
    again = write_table(spark.range(3).withColumn("year", F.lit(2003)), path, partition_by=["year"])
    assert sorted(r["id"] for r in again.collect()) == [0, 1, 2]
    assert again.columns == ["id", "year"]


def test_survey_stream_matches_batch(spark, tiny_root):
    survey_pd = pd.read_parquet(f"{tiny_root}/portfolio_survey.parquet")
    source = scratch()
    export_csv(survey_pd, source, parts=3)
    header = list(pd.read_csv(os.path.join(source, "export_0.csv"), nrows=0).columns)
    survey = read_survey(spark, f"{tiny_root}/portfolio_survey.parquet")
    crosswalk = ingest.country_crosswalk(survey, Inputs(spark, tiny_root).economies()).cache()
    out, progress = scratch(), scratch()
    query = ingest_survey_stream(spark, source, header, crosswalk, out, progress)
    query.awaitTermination(300)
    assert query.exception() is None
    streamed = spark.read.parquet(out).drop("batch")
    assert holdings_summary(streamed) == holdings_summary(ingest.build_holdings(survey, crosswalk))
    # A second run finds no new files and adds nothing.
    again = ingest_survey_stream(spark, source, header, crosswalk, out, progress)
    again.awaitTermination(300)
    assert spark.read.parquet(out).count() == streamed.count()


@pytest.mark.parametrize("name", ["economies", "country_roles", "gravity_pairs", "fx_quarterly", "currency_map"])
def test_declared_schemas_read(spark, tiny_root, name):
    df = Inputs(spark, tiny_root).table(name)
    assert df.limit(1).count() == 1
