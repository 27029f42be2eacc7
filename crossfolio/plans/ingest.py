"""Survey ingest: country crosswalk, long holdings, catalogs and survey checks.

The survey is wide: one row per reporter, counterpart, indicator, sector,
counterpart sector and attribute, one text column per year. Ingest resolves
both countries to ISO3 through a crosswalk built from the codes and names the
survey itself uses, then turns year columns into rows and keeps the cells that
are numbers.

Only the crosswalk needs the regular-expression name match, and it runs on the
distinct (code, name) pairs: a few hundred rows whatever the survey's size.
The fact rows meet the crosswalk through a broadcast equi-join on code and name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossfolio.functions.names import clean_names
from crossfolio.functions.numeric import is_number_text, parse_number
from crossfolio.operators.lookups import broadcast_if_small, resolve_names
from crossfolio.operators.reshape import period_columns, unpivot_periods
from crossfolio.session import materialize

# Exact whole-name overrides applied before the dictionary patterns when
# resolving survey country names.
SURVEY_NAME_OVERRIDES = {
    "Kosovo, Rep. of": "KOS",
    "Curaçao and Sint Maarten": "ANT",
    "Netherlands Antilles": "ANT",
    "Curaçao, Kingdom of the Netherlands": "CUW",
    "Sint Maarten, Kingdom of the Netherlands": "SXM",
    "Aruba, Kingdom of the Netherlands": "ABW",
}

HOLDINGS_COLUMNS = [
    "country_iso3",
    "counterpart_iso3",
    "country_code",
    "counterpart_country_code",
    "indicator",
    "sector",
    "counterpart_sector",
    "year",
    "holding",
]

SURVEY_KEYS = [
    "country_code",
    "counterpart_country_code",
    "indicator_code",
    "sector_code",
    "counterpart_sector_code",
    "attribute",
]


def integer_code(code: Column) -> Column:
    """A code text read as a whole number; NULL when it is not one."""
    return F.when(code.rlike(r"^\s*[0-9]+\s*\z"), F.trim(code).try_cast("bigint"))


def survey_economies(survey: DataFrame) -> DataFrame:
    """Distinct (imf_code, country) pairs over both sides of the survey."""
    sides = [
        F.struct(F.col(f"{side}country_code").alias("imf_code"), F.col(f"{side}country_name").alias("country"))
        for side in ("", "counterpart_")
    ]
    return survey.select(F.inline(F.array(*sides))).distinct()


def country_crosswalk(
    survey: DataFrame,
    economies: DataFrame,
    overrides: dict[str, str] = SURVEY_NAME_OVERRIDES,
    economies_rows: int | None = None,
) -> DataFrame:
    """Every (code, name) of the survey with its ISO3 by code, by name, and the chosen one.

    The name wins over the code, as names are the more specific spelling.
    ``economies_rows`` is the dictionary's row count, when already known. The
    distinct pairs are written once, so the survey is scanned once.
    """
    if economies_rows is None:
        economies_rows = economies.count()
    pairs = materialize(survey_economies(survey))
    by_code = broadcast_if_small(
        economies.select(F.col("imf_code").alias("_code"), F.col("iso3").alias("iso3_by_code")), rows=economies_rows
    )
    names = resolve_names(pairs, "country", economies, overrides, economies_rows).select(
        "country", F.col("resolved").alias("iso3_by_name")
    )
    return (
        pairs.join(by_code, integer_code(F.col("imf_code")) == F.col("_code"), "left")
        .join(names, "country", "left")
        .select(
            "imf_code",
            "country",
            "iso3_by_code",
            "iso3_by_name",
            F.coalesce("iso3_by_name", "iso3_by_code").alias("iso3"),
        )
    )


def unmapped_countries(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk rows that neither lookup resolved."""
    return crosswalk.where(F.col("iso3").isNull()).select("imf_code", "country")


def code_conflicts(crosswalk: DataFrame) -> DataFrame:
    """Codes whose spellings resolve to two or more ISO3 codes."""
    names = crosswalk.groupBy("imf_code").agg(F.count_distinct("country").alias("n_names"))
    return (
        crosswalk.where(F.col("iso3").isNotNull())
        .groupBy("imf_code")
        .agg(F.count_distinct("iso3").alias("n_iso3"))
        .where(F.col("n_iso3") >= 2)
        .join(names, "imf_code")
        .select("imf_code", "n_iso3", "n_names")
    )


def with_both_iso3(rows: DataFrame, crosswalk: DataFrame, crosswalk_rows: int | None = None) -> DataFrame:
    """Survey rows with ``country_iso3`` and ``counterpart_iso3`` by each side's code and name.

    A code that carries names of several countries resolves by the name of the
    row at hand. ``crosswalk_rows``, when known, bounds the broadcast decision.
    """
    economies = crosswalk.groupBy("imf_code", "country").agg(F.min("iso3").alias("iso3"))
    economies = broadcast_if_small(economies, rows=crosswalk_rows)
    for side in ("", "counterpart_"):
        own = economies.select(
            F.col("imf_code").alias("_code"), F.col("country").alias("_name"), F.col("iso3").alias(f"{side or 'country_'}iso3")
        )
        same = rows[f"{side}country_code"].eqNullSafe(own["_code"]) & rows[f"{side}country_name"].eqNullSafe(own["_name"])
        rows = rows.join(own, same, "left").drop("_code", "_name")
    return rows


def build_holdings(
    survey: DataFrame,
    crosswalk: DataFrame,
    years: Iterable[int] | None = None,
    where: Column | None = None,
    crosswalk_rows: int | None = None,
) -> DataFrame:
    """Long holdings: one row per Value survey row and year whose cell is a number.

    ``years`` limits the year columns read and ``where`` filters survey rows on
    their identifying columns before the reshape; both reach the Parquet scan.
    Repeated survey rows each give their own rows. ``crosswalk_rows``, when
    known, bounds the code map for the broadcast decision.
    """
    rows = survey.where(F.col("attribute") == "Value")
    if where is not None:
        rows = rows.where(where)
    ids = [
        "country_iso3",
        "counterpart_iso3",
        "country_code",
        "counterpart_country_code",
        "indicator_code",
        "sector_code",
        "counterpart_sector_code",
    ]
    resolved = with_both_iso3(rows, crosswalk, crosswalk_rows)
    parsed = resolved.select(*ids, *[parse_number(c).alias(c) for c in period_columns(resolved, "x", years)])
    long = unpivot_periods(parsed, ids, prefix="x", period_col="year", value_col="holding")
    return long.select(
        "country_iso3",
        "counterpart_iso3",
        "country_code",
        "counterpart_country_code",
        F.col("indicator_code").alias("indicator"),
        F.col("sector_code").alias("sector"),
        F.col("counterpart_sector_code").alias("counterpart_sector"),
        "year",
        "holding",
    ).where(F.col("holding").isNotNull())


def indicator_catalog(survey: DataFrame) -> DataFrame:
    """Distinct indicator and holder-sector codes with their names, over all rows."""
    return survey.select("indicator_code", "indicator_name", "sector_name", "sector_code").distinct()


def indicator_row_counts(survey: DataFrame) -> DataFrame:
    """Raw row count per indicator code and name."""
    return survey.groupBy("indicator_code", "indicator_name").agg(F.count(F.lit(1)).alias("n_rows"))


def survey_cell_audit(survey: DataFrame) -> DataFrame:
    """Non-null, non-numeric year cells of Value rows, counted per year and cell text."""
    rows = survey.where(F.col("attribute") == "Value")
    long = unpivot_periods(rows.select([c for c in rows.columns if c.lower().startswith("x")]), [], prefix="x")
    return (
        long.where(F.col("cell").isNotNull() & ~is_number_text(F.col("cell")))
        .groupBy("year", "cell")
        .agg(F.count(F.lit(1)).alias("n_cells"))
    )


def survey_repeated_rows(survey: DataFrame, keys: list[str] = SURVEY_KEYS) -> DataFrame:
    """Identifying-key groups with more than one row: their size and distinct whole rows.

    Rows are counted per key on the key columns alone; only those of repeated
    keys are compared as a whole. Both counts fold rows inside tasks before
    they shuffle, and whole rows are spread by a hash of every column, so one
    key with many rows is not sent to one task.
    """
    counts = survey.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    repeated = counts.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    per_row = survey.join(repeated, same, "left_semi").groupBy(*survey.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
    )


def header_map(spark: SparkSession, raw_names: list[str]) -> DataFrame:
    """Raw survey headers, in file order, with their clean snake_case names."""
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("raw_name", T.StringType()),
            T.StructField("clean_name", T.StringType()),
        ]
    )
    rows = [(i + 1, raw, clean) for i, (raw, clean) in enumerate(zip(raw_names, clean_names(raw_names)))]
    return spark.createDataFrame(rows, schema)


# DuckDB SQL stating the same results as the survey profiles and checks, over the raw
# survey as a view.

INDICATOR_CATALOG_SQL = """
SELECT DISTINCT indicator_code, indicator_name, sector_name, sector_code
FROM portfolio_survey
"""

INDICATOR_ROW_COUNTS_SQL = """
SELECT indicator_code, indicator_name, CAST(count(*) AS BIGINT) AS n_rows
FROM portfolio_survey
GROUP BY indicator_code, indicator_name
"""

SURVEY_CELL_AUDIT_SQL = r"""
WITH value_rows AS (
    SELECT COLUMNS('^x') FROM portfolio_survey WHERE attribute = 'Value'
),
cells AS (
    UNPIVOT value_rows ON COLUMNS(*) INTO NAME label VALUE cell
)
SELECT CAST(substr(label, 2) AS INTEGER) AS year,
       cell,
       CAST(count(*) AS BIGINT) AS n_cells
FROM cells
WHERE cell IS NOT NULL
  AND NOT (regexp_full_match(regexp_replace(cell, '^\s+|\s+$', '', 'g'),
                             '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND coalesce(isfinite(TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g') AS DOUBLE)), false))
GROUP BY 1, 2
"""

SURVEY_REPEATED_ROWS_SQL = """
WITH whole_rows AS (
    SELECT *, count(*) AS copies FROM portfolio_survey GROUP BY ALL
)
SELECT country_code, counterpart_country_code, indicator_code, sector_code,
       counterpart_sector_code, attribute,
       CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(count(*) AS BIGINT) AS n_distinct
FROM whole_rows
GROUP BY country_code, counterpart_country_code, indicator_code, sector_code,
         counterpart_sector_code, attribute
HAVING sum(copies) > 1
"""

SURVEY_HEADERS_SQL = r"""
WITH raw AS (
    SELECT CAST(column_index AS INTEGER) AS position, column_name AS raw_name
    FROM duckdb_columns()
    WHERE table_name = 'portfolio_survey'
),
cleaned AS (
    SELECT position, raw_name,
           trim(regexp_replace(lower(raw_name), '[^\pL\pN]+', '_', 'g'), '_') AS base
    FROM raw
),
prefixed AS (
    SELECT position, raw_name,
           CASE WHEN regexp_matches(base, '^[0-9]') THEN 'x' || base ELSE base END AS name
    FROM cleaned
)
SELECT position, raw_name,
       CASE WHEN row_number() OVER (PARTITION BY name ORDER BY position) = 1 THEN name
            ELSE name || '_' || CAST(row_number() OVER (PARTITION BY name ORDER BY position) AS VARCHAR)
       END AS clean_name
FROM prefixed
"""
