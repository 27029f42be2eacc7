"""Jobs that write tables, and the whole analysis run.

Every table is written and read back, so each stage starts from files in the
shared folder instead of recomputing its lineage, a rerun after a stop part way
replaces every table, and a written table is exactly what its own query returns.

Table folders below ``out_dir``:

``holdings``, ``crosswalk``, ``crosswalk_code_conflicts``, ``indicator_catalog``,
``gravity``, ``fx``, ``panel``, ``shares``, ``coefficients``, ``fit_stats``,
``implied_fx``, ``whatif_holdings``, ``whatif_inflows``, ``whatif_outflows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossfolio.plans import covariates, groups, implied, ingest, model, panel, shares, whatif
from crossfolio.session import materialize
from crossfolio.sources.sink import read_built, write_table
from crossfolio.sources.tables import Inputs


def table_path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def ingest_survey(spark: SparkSession, inputs: Inputs, out_dir: str) -> DataFrame:
    """Writes the crosswalk, its conflicts, the indicator catalog and the long holdings.

    Returns the holdings. Codes that carry names of several countries are
    reported in ``crosswalk_code_conflicts``; each row resolves by its own name.
    """
    survey = inputs.survey()
    crosswalk = write_table(
        ingest.country_crosswalk(survey, inputs.economies()), table_path(out_dir, "crosswalk")
    )
    write_table(ingest.indicator_catalog(survey), table_path(out_dir, "indicator_catalog"))
    write_table(ingest.code_conflicts(crosswalk), table_path(out_dir, "crosswalk_code_conflicts"))
    return write_table(ingest.build_holdings(survey, crosswalk), table_path(out_dir, "holdings"))


def write_gravity(inputs: Inputs, out_dir: str) -> DataFrame:
    return write_table(covariates.build_gravity(inputs.gravity_pairs()), table_path(out_dir, "gravity"))


def write_fx(inputs: Inputs, out_dir: str) -> DataFrame:
    return write_table(
        covariates.build_year_end_fx(inputs.fx_quarterly(), inputs.currency_map()), table_path(out_dir, "fx")
    )


def full_analysis_run(
    spark: SparkSession,
    inputs: Inputs,
    out_dir: str,
    base: str = "inside",
    mover: str = whatif.MOVER,
    host: str = whatif.HOST,
) -> DataFrame:
    """Builds every table from the raw inputs and runs the share, implied-rate and
    relocation analyses. Returns the implied rate table."""
    ingest_survey(spark, inputs, out_dir)
    crosswalk = read_built(spark, table_path(out_dir, "crosswalk"))
    gravity = write_gravity(inputs, out_dir)
    fx = write_fx(inputs, out_dir)
    country_groups = materialize(groups.country_groups(inputs.country_roles(), inputs.economies()))

    bilateral = panel.bilateral_from_survey(inputs.survey(), crosswalk, country_groups)
    merged = write_table(panel.merged_panel(bilateral, gravity, fx), table_path(out_dir, "panel"))
    share_panel = write_table(shares.portfolio_shares(merged, base), table_path(out_dir, "shares"))

    fit = model.fit_share_regression(share_panel)
    write_table(fit.coefficients(spark), table_path(out_dir, "coefficients"))
    write_table(model.fit_stats(spark, share_panel, fit), table_path(out_dir, "fit_stats"))

    wealth = implied.implied_wealth(model.predicted_shares(share_panel, fit))
    summary = write_table(implied.implied_fx_summary(wealth), table_path(out_dir, "implied_fx"))

    distances = whatif.relocated_distances(gravity, mover, host)
    moved = write_table(
        whatif.whatif_holdings(share_panel, distances, fit, mover), table_path(out_dir, "whatif_holdings")
    )
    write_table(whatif.whatif_inflows(moved, mover), table_path(out_dir, "whatif_inflows"))
    write_table(whatif.whatif_outflows(moved, mover), table_path(out_dir, "whatif_outflows"))
    return summary
