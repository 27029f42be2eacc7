"""Country groups of the study: issuers, investors and tax havens as ISO3 sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfolio.operators.lookups import resolve_names

# Exact whole-name overrides for the country-role list.
ROLE_NAME_OVERRIDES = {"Kosovo": "KOS", "Netherlands Antilles": "ANT"}

# Members added to the investor and tax-haven sets: the two successors of the
# Netherlands Antilles.
EXTRA_MEMBERS = ("CUW", "SXM")


def resolved_roles(
    roles: DataFrame,
    economies: DataFrame,
    overrides: dict[str, str] = ROLE_NAME_OVERRIDES,
    economies_rows: int | None = None,
) -> DataFrame:
    """Role rows with ``iso3`` (NULL when no single ISO3 matches) and ``n_matches``."""
    names = resolve_names(roles, "country", economies, overrides, economies_rows)
    return roles.join(names, "country", "left").select(
        "country", "type", "market", F.col("resolved").alias("iso3"), "n_matches"
    )


def country_groups(
    roles: DataFrame,
    economies: DataFrame,
    issuer_type: str = "issuer",
    investor_type: str = "Investor",
    haven_market: str = "tax haven",
    extras: tuple[str, ...] = EXTRA_MEMBERS,
    overrides: dict[str, str] = ROLE_NAME_OVERRIDES,
    economies_rows: int | None = None,
) -> DataFrame:
    """Distinct (grp, iso3) for grp in issuer, investor, tax_haven."""
    spark: SparkSession = roles.sparkSession
    named = resolved_roles(roles, economies, overrides, economies_rows).where(F.col("iso3").isNotNull())
    grp = (
        named.select(
            F.explode(
                F.array_compact(
                    F.array(
                        F.when(F.col("type") == issuer_type, F.lit("issuer")),
                        F.when(F.col("type") == investor_type, F.lit("investor")),
                        F.when(F.col("market") == haven_market, F.lit("tax_haven")),
                    )
                )
            ).alias("grp"),
            "iso3",
        )
    )
    added = spark.createDataFrame([(g, c) for g in ("investor", "tax_haven") for c in extras], "grp string, iso3 string")
    return grp.unionByName(added).distinct()


def unmapped_roles(roles: DataFrame, economies: DataFrame, overrides: dict[str, str] = ROLE_NAME_OVERRIDES) -> DataFrame:
    """Role rows whose name resolves to no ISO3 code."""
    return resolved_roles(roles, economies, overrides).where(F.col("iso3").isNull()).select(
        "country", "type", "market", "n_matches"
    )


def members(groups: DataFrame, grp: str) -> DataFrame:
    """The ISO3 codes of one group."""
    return groups.where(F.col("grp") == grp).select("iso3")
