"""The wide holdings survey.

The survey carries one text column per year, so its schema depends on the
export. The readers take the column list from the file metadata (the Parquet
footer or the CSV header line, never the rows), clean the names, and then read
with a declared all-text schema: no cell is ever type-inferred.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T

from crossfolio.functions.names import clean_names

# Identifying columns of the survey after header cleaning.
ID_COLUMNS = [
    "country_name",
    "country_code",
    "indicator_name",
    "indicator_code",
    "sector_name",
    "sector_code",
    "counterpart_sector_name",
    "counterpart_sector_code",
    "counterpart_country_name",
    "counterpart_country_code",
    "attribute",
]


def text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def survey_columns(spark: SparkSession, path: str) -> list[str]:
    """Raw column headers of a Parquet survey, in file order."""
    return spark.read.parquet(path).columns


def read_survey(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet survey with every column declared as text."""
    raw = survey_columns(spark, path)
    df = spark.read.schema(text_schema(raw)).parquet(path)
    clean = clean_names(raw)
    if clean != raw:
        df = df.toDF(*clean)
    return df


def csv_reader(spark: SparkSession, null_value: str = "NA", multi_line: bool = False) -> DataFrameReader:
    """Reads CSV with a header line and quoted fields, texts as they are.

    Unquoted empty fields and ``null_value`` are NULL. ``multi_line`` allows line
    breaks in fields; each file is then read by one task.
    """
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("multiLine", multi_line)
    )


def read_survey_csv(spark: SparkSession, path: str, null_value: str = "NA", multi_line: bool = False) -> DataFrame:
    """CSV survey exports: one file, or a folder of exports with any columns and order.

    All columns are text. Each file's cells go to the columns that its own
    header names; a column that a file lacks is NULL in its rows.
    """
    reader = csv_reader(spark, null_value, multi_line)
    exports: dict[tuple, list[str]] = {}
    for row in spark.read.format("binaryFile").load(path).select("path").sort("path").collect():  # one per file
        exports.setdefault(tuple(reader.csv(row.path).columns), []).append(row.path)
    if not exports:
        raise FileNotFoundError(f"no CSV export at {path}")
    frames = [reader.schema(text_schema(clean_names(list(header)))).csv(files) for header, files in exports.items()]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), frames)
