"""The raw inputs, read with declared schemas.

``Inputs`` names the tables of a study folder. Every reader passes a
schema, so nothing is inferred at scale, and Spark still prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crossfolio.sources.survey import csv_reader, read_survey, read_survey_csv

ECONOMIES = T.StructType(
    [
        T.StructField("imf_code", T.LongType()),
        T.StructField("iso3", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("name_pattern", T.StringType()),
    ]
)

COUNTRY_ROLES = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("market", T.StringType()),
    ]
)

GRAVITY_PAIRS = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("iso3_o", T.StringType()),
        T.StructField("iso3_d", T.StringType()),
        T.StructField("distw", T.DoubleType()),
        T.StructField("contig", T.IntegerType()),
        T.StructField("comlang_off", T.IntegerType()),
        T.StructField("gdp_d", T.DoubleType()),
        T.StructField("gdpcap_d", T.DoubleType()),
    ]
)

FX_QUARTERLY = T.StructType(
    [
        T.StructField("quarter", T.DoubleType()),
        T.StructField("iso_currency", T.StringType()),
        T.StructField("fx_per_usd", T.DoubleType()),
    ]
)

CURRENCY_MAP = T.StructType(
    [
        T.StructField("iso_currency_code", T.StringType()),
        T.StructField("iso_country_code", T.StringType()),
    ]
)

# The years in which a country has a currency; no last year while it is in use.
CURRENCY_PERIODS = T.StructType(
    [
        T.StructField("iso_country_code", T.StringType()),
        T.StructField("iso_currency_code", T.StringType()),
        T.StructField("first_year", T.IntegerType()),
        T.StructField("last_year", T.IntegerType()),
    ]
)

SCHEMAS = {
    "economies": ECONOMIES,
    "country_roles": COUNTRY_ROLES,
    "gravity_pairs": GRAVITY_PAIRS,
    "fx_quarterly": FX_QUARTERLY,
    "currency_map": CURRENCY_MAP,
    "currency_periods": CURRENCY_PERIODS,
    "fx_withdrawn": FX_QUARTERLY,
}


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_csv_table(
    spark: SparkSession, path: str, schema: T.StructType, null_value: str = "NA", multi_line: bool = False
) -> DataFrame:
    """A CSV table with a header, quoted fields and a declared schema.

    A header with other names or another order than the schema is an error.
    """
    reader = csv_reader(spark, null_value, multi_line).option("enforceSchema", False).option("mode", "FAILFAST")
    return reader.schema(schema).csv(path)


@dataclass(frozen=True)
class Inputs:
    """The raw tables of one study folder, as ``<root>/<name>.parquet`` or ``.csv``.

    With ``csv`` all of them are CSV; the survey may then be a folder of several
    exports. Unquoted empty fields and ``null_value`` are NULL there. Large files are
    split over tasks, unless ``multi_line`` allows line breaks in texts: then one
    task reads each file.
    """

    spark: SparkSession
    root: str
    csv: bool = False
    null_value: str = "NA"
    multi_line: bool = False

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.{'csv' if self.csv else 'parquet'}"

    def survey(self) -> DataFrame:
        path = self.path("portfolio_survey")
        return read_survey_csv(self.spark, path, self.null_value, self.multi_line) if self.csv else read_survey(self.spark, path)

    def table(self, name: str) -> DataFrame:
        if self.csv:
            return read_csv_table(self.spark, self.path(name), SCHEMAS[name], self.null_value, self.multi_line)
        return read_parquet_table(self.spark, self.path(name), SCHEMAS[name])

    def economies(self) -> DataFrame:
        return self.table("economies")

    def country_roles(self) -> DataFrame:
        return self.table("country_roles")

    def gravity_pairs(self) -> DataFrame:
        return self.table("gravity_pairs")

    def fx_quarterly(self) -> DataFrame:
        return self.table("fx_quarterly")

    def currency_map(self) -> DataFrame:
        return self.table("currency_map")

    def currency_periods(self) -> DataFrame:
        return self.table("currency_periods")

    def fx_withdrawn(self) -> DataFrame:
        """Quarterly rates of currencies that are no longer in use."""
        return self.table("fx_withdrawn")
