"""Pair covariates and year-end exchange rates.

Both builds are single-stage projections and filters over their inputs; the
rate build adds one broadcast join to the (fixed, small) currency map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfolio.functions.calendar import quarter_of_year, quarter_year
from crossfolio.functions.numeric import nan_to_null, safe_div, safe_ln
from crossfolio.operators.lookups import broadcast_if_small

GRAVITY_COLUMNS = ["year", "investor", "issuer", "dist", "comlang", "gdp", "gdp_cap"]
FX_COLUMNS = ["year", "fx", "currency", "issuer"]


def build_gravity(pairs: DataFrame, first_year: int = 2002) -> DataFrame:
    """Covariates per investor (origin), issuer (destination) and year.

    dist is in thousands of km; gdp and gdp_cap are logs of the issuer's GDP
    and GDP per head, NULL for zero or negative values. Self-pairs stay as
    they are.
    """
    return pairs.where(F.col("year") >= first_year).select(
        "year",
        F.col("iso3_o").alias("investor"),
        F.col("iso3_d").alias("issuer"),
        (nan_to_null("distw") / F.lit(1000.0)).alias("dist"),
        F.col("comlang_off").alias("comlang"),
        safe_ln(nan_to_null("gdp_d")).alias("gdp"),
        safe_ln(nan_to_null("gdpcap_d")).alias("gdp_cap"),
    )


def fx_quarter_calendar(rates: DataFrame) -> DataFrame:
    """Every quarterly rate row with its calendar year and quarter of year."""
    return rates.select(
        "iso_currency",
        quarter_year("quarter").alias("year"),
        quarter_of_year("quarter").alias("quarter_of_year"),
        "fx_per_usd",
    )


def build_year_end_fx(
    rates: DataFrame, currency_map: DataFrame, first_year: int = 2002, quarter: int = 4
) -> DataFrame:
    """Year-end rate in US dollars per unit, one row per currency and country using it.

    A currency with no country keeps one row with a NULL issuer.
    """
    year_end = (
        fx_quarter_calendar(rates)
        .where((F.col("year") >= first_year) & (F.col("quarter_of_year") == quarter))
        .select("year", safe_div(F.lit(1.0), nan_to_null("fx_per_usd")).alias("fx"), F.col("iso_currency").alias("currency"))
    )
    countries = broadcast_if_small(
        currency_map.select(F.col("iso_currency_code").alias("_cur"), F.col("iso_country_code").alias("issuer"))
    )
    return year_end.join(countries, year_end["currency"] == countries["_cur"], "left").select(*FX_COLUMNS)


def fx_unmapped_currencies(fx: DataFrame) -> DataFrame:
    """Currencies with year-end rows of NULL issuer: distinct years and NULL rates among them."""
    return (
        fx.where(F.col("issuer").isNull())
        .groupBy("currency")
        .agg(
            F.count_distinct("year").alias("n_years"),
            F.sum(F.when(F.col("fx").isNull(), 1).otherwise(0)).cast("bigint").alias("n_null_fx"),
        )
    )


# DuckDB SQL stating the same results as the builds above, over the raw tables as views.

GRAVITY_SQL = """
SELECT year,
       iso3_o AS investor,
       iso3_d AS issuer,
       distw / 1000.0 AS dist,
       comlang_off AS comlang,
       CASE WHEN gdp_d > 0 THEN ln(gdp_d) END AS gdp,
       CASE WHEN gdpcap_d > 0 THEN ln(gdpcap_d) END AS gdp_cap
FROM gravity_pairs
WHERE year >= 2002
"""

FX_CALENDAR_SQL = """
SELECT iso_currency,
       CAST(1960 + floor(quarter / 4) AS INTEGER) AS year,
       CAST(quarter - 4 * floor(quarter / 4) + 1 AS INTEGER) AS quarter_of_year,
       fx_per_usd
FROM fx_quarterly
"""

YEAR_END_FX_SQL = """
WITH q AS (
    SELECT CAST(1960 + floor(quarter / 4) AS INTEGER) AS year,
           CAST(quarter - 4 * floor(quarter / 4) + 1 AS INTEGER) AS quarter_of_year,
           iso_currency,
           fx_per_usd
    FROM fx_quarterly
)
SELECT q.year,
       CASE WHEN q.fx_per_usd <> 0 THEN 1.0 / q.fx_per_usd END AS fx,
       q.iso_currency AS currency,
       m.iso_country_code AS issuer
FROM q
LEFT JOIN currency_map AS m ON q.iso_currency = m.iso_currency_code
WHERE q.year >= 2002 AND q.quarter_of_year = 4
"""

UNMAPPED_CURRENCIES_SQL = f"""
WITH fx AS ({YEAR_END_FX_SQL})
SELECT currency,
       CAST(count(DISTINCT year) AS BIGINT) AS n_years,
       CAST(sum(CASE WHEN fx IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_fx
FROM fx
WHERE issuer IS NULL
GROUP BY currency
"""
