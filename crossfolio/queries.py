"""Every job of the analysis as a function of ``(spark, root)``.

``root`` is a folder holding the raw inputs as ``<name>.parquet``:
``portfolio_survey``, ``economies``, ``country_roles``, ``gravity_pairs``,
``fx_quarterly`` and ``currency_map``, and for the split of changes in holdings
``currency_periods`` and ``fx_withdrawn``. More keyword arguments go to
:class:`~crossfolio.study.Study` or, in jobs over raw tables, to
:class:`~crossfolio.sources.tables.Inputs`: ``csv=True`` reads ``<name>.csv``, and
``mover``, ``host`` and ``indicator`` choose what is analysed. Each function returns a DataFrame; the
jobs that build tables also write them, replacing older versions, below
``<spark.checkpoint.dir>/tables/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfolio.operators.lookups import resolve_names
from crossfolio.operators.reshape import period_columns
from crossfolio.plans import (
    bands,
    blocs,
    breaks,
    clearing,
    covariates,
    elasticity,
    flows,
    groups,
    implied,
    ingest,
    lookthrough,
    model,
    panel,
    reports,
    run,
    shares,
    suggestions,
    whatif,
)
from crossfolio.session import materialize, tables_dir
from crossfolio.sources.sink import write_table
from crossfolio.sources.survey import survey_columns
from crossfolio.sources.tables import Inputs
from crossfolio.study import Study

# --- survey ingest and checks ----------------------------------------------


def normalize_survey_headers(spark: SparkSession, root: str, **options) -> DataFrame:
    """Raw survey headers with the clean snake_case names later jobs use."""
    inputs = Inputs(spark, root, **options)
    return ingest.header_map(spark, survey_columns(spark, inputs.path("portfolio_survey")))


def ingest_survey_holdings(spark: SparkSession, root: str, **options) -> DataFrame:
    """Reads the wide survey, resolves both countries, writes long holdings, crosswalk and catalog."""
    return run.ingest_survey(spark, Inputs(spark, root, **options), tables_dir(spark, root))


def country_crosswalk(spark: SparkSession, root: str, **options) -> DataFrame:
    """Every economy code and name of the survey with ISO3 by code, by name, and chosen."""
    return Study(spark, root, **options).crosswalk


def unmapped_countries(spark: SparkSession, root: str, **options) -> DataFrame:
    """Survey codes and names that neither lookup resolved."""
    return ingest.unmapped_countries(Study(spark, root, **options).crosswalk)


def crosswalk_code_conflicts(spark: SparkSession, root: str, **options) -> DataFrame:
    """Codes whose spellings resolve to more than one ISO3 code."""
    return ingest.code_conflicts(Study(spark, root, **options).crosswalk)


def dictionary_pattern_check(spark: SparkSession, root: str, **options) -> DataFrame:
    """Dictionary entries whose own name does not resolve to their own ISO3."""
    economies = Inputs(spark, root, **options).economies()
    named = economies.where(F.col("iso3").isNotNull() & F.col("name").isNotNull())
    resolved = resolve_names(named, "name", economies, ingest.SURVEY_NAME_OVERRIDES)
    return (
        named.join(resolved, "name")
        .where(F.col("resolved").isNull() | (F.col("resolved") != F.col("iso3")))
        .select("imf_code", "name", "iso3", "resolved", "n_matches")
    )


def indicator_catalog(spark: SparkSession, root: str, **options) -> DataFrame:
    """Distinct indicator and holder-sector codes with their names."""
    return ingest.indicator_catalog(Inputs(spark, root, **options).survey())


def indicator_row_counts(spark: SparkSession, root: str, **options) -> DataFrame:
    """Raw survey rows per indicator code and name."""
    return ingest.indicator_row_counts(Inputs(spark, root, **options).survey())


def survey_cell_audit(spark: SparkSession, root: str, **options) -> DataFrame:
    """Non-numeric year cells of Value rows, per year and cell text."""
    return ingest.survey_cell_audit(Inputs(spark, root, **options).survey())


def survey_repeated_rows(spark: SparkSession, root: str, **options) -> DataFrame:
    """Survey key groups that occur more than once."""
    return ingest.survey_repeated_rows(Inputs(spark, root, **options).survey())


# --- covariates -----------------------------------------------------------


def build_gravity(spark: SparkSession, root: str, **options) -> DataFrame:
    """Pair covariates per investor, issuer and year; writes the gravity table."""
    return run.write_gravity(Inputs(spark, root, **options), tables_dir(spark, root))


def build_year_end_fx(spark: SparkSession, root: str, **options) -> DataFrame:
    """Year-end rate per currency and country; writes the fx table."""
    return run.write_fx(Inputs(spark, root, **options), tables_dir(spark, root))


def fx_quarter_calendar(spark: SparkSession, root: str, **options) -> DataFrame:
    """Every quarterly rate row with calendar year and quarter."""
    return covariates.fx_quarter_calendar(Inputs(spark, root, **options).fx_quarterly())


def fx_unmapped_currencies(spark: SparkSession, root: str, **options) -> DataFrame:
    """Currencies with year-end rates that no country uses."""
    return covariates.fx_unmapped_currencies(Study(spark, root, **options).fx)


# --- groups and panel -----------------------------------------------------


def country_groups(spark: SparkSession, root: str, **options) -> DataFrame:
    """Issuer, investor and tax-haven ISO3 sets."""
    return Study(spark, root, **options).groups


def unmapped_roles(spark: SparkSession, root: str, **options) -> DataFrame:
    """Country-role rows whose name resolves to no ISO3."""
    inputs = Inputs(spark, root, **options)
    return groups.unmapped_roles(inputs.country_roles(), inputs.economies())


def country_name_suggestions(spark: SparkSession, root: str, **options) -> DataFrame:
    """Countries spelled much like the survey and role names that no lookup resolved."""
    study = Study(spark, root, **options)
    survey = ingest.unmapped_countries(study.crosswalk).select(F.lit("survey").alias("origin"), F.col("country").alias("name"))
    roles = groups.unmapped_roles(study.inputs.country_roles(), study.economies)
    names = survey.unionByName(roles.select(F.lit("country_roles").alias("origin"), F.col("country").alias("name")))
    return suggestions.country_suggestions(materialize(names), study.economies)


def bilateral_holdings(spark: SparkSession, root: str, **options) -> DataFrame:
    """Debt-security holdings per investor, issuer and year, non-members as OTH."""
    return Study(spark, root, **options).bilateral


def merged_panel(spark: SparkSession, root: str, **options) -> DataFrame:
    """Bilateral holdings with covariates and rates; writes the panel table."""
    return write_table(Study(spark, root, **options).panel, run.table_path(tables_dir(spark, root), "panel"))


def panel_missing_covariates(spark: SparkSession, root: str, **options) -> DataFrame:
    """Panel rows lacking covariates or a rate, per year and reason."""
    return panel.panel_missing_covariates(Study(spark, root, **options).panel)


def bilateral_equity_holdings(spark: SparkSession, root: str, **options) -> DataFrame:
    """Equity holdings per investor, issuer and year, non-members as OTH."""
    return Study(spark, root, indicator=panel.EQUITY_INDICATOR, **options).bilateral


def investor_year_totals(spark: SparkSession, root: str, **options) -> DataFrame:
    """Wealth, inside total and issuer rows per investor-year."""
    return shares.investor_year_totals(Study(spark, root, **options).bilateral)


# --- shares ---------------------------------------------------------------


def portfolio_shares(spark: SparkSession, root: str, **options) -> DataFrame:
    """Wealth, shares and log share ratio per panel row (inside base)."""
    return Study(spark, root, **options).shares()


def portfolio_shares_outside_base(spark: SparkSession, root: str, **options) -> DataFrame:
    """Shares with the OTH holdings as base."""
    return Study(spark, root, **options).shares("outside").select(*shares.SHORT_SHARE_COLUMNS)


def shares_excluding_havens(spark: SparkSession, root: str, **options) -> DataFrame:
    """Shares recomputed without holdings in tax-haven issuers."""
    study = Study(spark, root, **options)
    havens = groups.members(study.groups, "tax_haven")
    return shares.shares_excluding(study.panel, havens).select(*shares.SHORT_SHARE_COLUMNS)


def undefined_shares_audit(spark: SparkSession, root: str, **options) -> DataFrame:
    """Rows whose log share ratio is undefined."""
    return shares.undefined_shares(Study(spark, root, **options).shares())


def share_status_counts(spark: SparkSession, root: str, **options) -> DataFrame:
    """Rows per year and share status, and how many are in the sample."""
    return (
        Study(spark, root, **options)
        .shares()
        .groupBy("year", "share_status")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.when(model.in_sample(), 1).otherwise(0)).cast("bigint").alias("n_in_sample"),
        )
    )


# --- regression -----------------------------------------------------------


def estimation_sample(spark: SparkSession, root: str, **options) -> DataFrame:
    """Rows the share regression is fitted on."""
    return model.estimation_sample(Study(spark, root, **options).shares())


def investor_year_dummies(spark: SparkSession, root: str, **options) -> DataFrame:
    """The share table with 0/1 columns per investor and year level."""
    return model.investor_year_dummies(Study(spark, root, **options).shares())


def share_regression_coefficients(spark: SparkSession, root: str, **options) -> DataFrame:
    """Term inference of the share regression; writes the coefficient table."""
    fit = Study(spark, root, **options).fit()
    return write_table(fit.coefficients(spark), run.table_path(tables_dir(spark, root), "coefficients"))


def share_regression_by_year(spark: SparkSession, root: str, **options) -> DataFrame:
    """The share regression fitted within each year: core terms per year."""
    return model.share_regression_by_year(spark, Study(spark, root, **options).shares())


def instrumented_share_regression(spark: SparkSession, root: str, **options) -> DataFrame:
    """The share regression with the issuer's GDP instrumented by its GDP two years before."""
    study = Study(spark, root, **options)
    gravity = covariates.build_gravity(study.inputs.gravity_pairs(), panel.FIRST_YEAR - model.YEARS_BEFORE)
    return model.instrumented_share_regression(spark, study.shares(), gravity)


def share_regression_clustered_errors(spark: SparkSession, root: str, **options) -> DataFrame:
    """Term inference of the share regression with standard errors clustered by investor."""
    study = Study(spark, root, **options)
    return model.clustered_coefficients(spark, study.shares(), study.fit())


def share_regression_with_issuer_effects(spark: SparkSession, root: str, **options) -> DataFrame:
    """Term inference of the share regression with issuer effects added."""
    return model.fit_share_regression(Study(spark, root, **options).shares(), model.EFFECTS_WITH_ISSUER).coefficients(spark)


def poisson_share_regression(spark: SparkSession, root: str, **options) -> DataFrame:
    """The share model in levels, zero holdings included: estimates and robust standard errors."""
    return model.poisson_share_regression(spark, Study(spark, root, **options).shares())


def issuer_holdout_errors(spark: SparkSession, root: str, **options) -> DataFrame:
    """Prediction errors for each issuer, by the share regression fitted on all other issuers."""
    study = Study(spark, root, **options)
    return model.issuer_holdout_errors(study.shares(), study.fit())


def debt_equity_share_gap(spark: SparkSession, root: str, **options) -> DataFrame:
    """Where investors hold one asset class more than the other: shares in equity and in debt."""
    study = Study(spark, root, **options)
    equity = panel.bilateral_from_survey(
        study.survey, study.crosswalk, study.groups, indicator=panel.EQUITY_INDICATOR, crosswalk_rows=study.crosswalk_rows
    )
    return shares.debt_equity_share_gap(study.bilateral, equity)


def equity_share_regression_coefficients(spark: SparkSession, root: str, **options) -> DataFrame:
    """Term inference of the share regression fitted on equity holdings."""
    return Study(spark, root, indicator=panel.EQUITY_INDICATOR, **options).fit().coefficients(spark)


def share_regression_fit_stats(spark: SparkSession, root: str, **options) -> DataFrame:
    """Sample size, rank, sigma, R squared, F test and residual five numbers."""
    study = Study(spark, root, **options)
    return model.fit_stats(spark, study.shares(), study.fit())


def share_regression_residual_quantiles(spark: SparkSession, root: str, **options) -> DataFrame:
    """Sketch quantiles of the regression residuals."""
    study = Study(spark, root, **options)
    return model.residual_quantiles(spark, study.shares(), study.fit())


def fitted_log_shares(spark: SparkSession, root: str, **options) -> DataFrame:
    """Fitted log ratio and residual of every sample row."""
    study = Study(spark, root, **options)
    return model.fitted_log_shares(study.shares(), study.fit())


def predicted_shares(spark: SparkSession, root: str, **options) -> DataFrame:
    """The share panel with predicted log ratios and shares."""
    return Study(spark, root, **options).predicted()


# --- implied wealth and rates ---------------------------------------------


def implied_wealth(spark: SparkSession, root: str, **options) -> DataFrame:
    """Implied wealth per investor-year and implied holding per row."""
    return Study(spark, root, **options).implied_wealth()


def implied_fx(spark: SparkSession, root: str, **options) -> DataFrame:
    """Demand-implied exchange rate on every panel row."""
    return implied.implied_fx(Study(spark, root, **options).implied_wealth())


def implied_fx_summary(spark: SparkSession, root: str, **options) -> DataFrame:
    """Actual and implied rate, demand and predicted demand per issuer-year; writes the table."""
    summary = implied.implied_fx_summary(Study(spark, root, **options).implied_wealth())
    return write_table(summary, run.table_path(tables_dir(spark, root), "implied_fx"))


def implied_fx_outside_base(spark: SparkSession, root: str, **options) -> DataFrame:
    """Implied rates per issuer-year with the OTH holdings as the share base."""
    return implied.implied_fx_summary(Study(spark, root, **options).implied_wealth("outside"))


def market_clearing_fx(spark: SparkSession, root: str, **options) -> DataFrame:
    """Rates at which investors want to hold exactly each issuer's debt, all issuers of a year together."""
    study = Study(spark, root, **options)
    summary = implied.implied_fx_summary(study.implied_wealth("outside"))
    return clearing.market_clearing_fx(study.shares("outside"), study.fit("outside"), summary)


def implied_fx_confidence_bands(spark: SparkSession, root: str, **options) -> DataFrame:
    """Implied rates per issuer-year with 90 percent bands over random choices of the investors."""
    study = Study(spark, root, **options)
    return bands.implied_fx_bands(spark, study.shares(), implied.implied_fx_summary(study.implied_wealth()))


def equity_implied_fx_summary(spark: SparkSession, root: str, **options) -> DataFrame:
    """Actual and implied rate per issuer-year, with demand and shares taken from equity holdings."""
    return implied.implied_fx_summary(Study(spark, root, indicator=panel.EQUITY_INDICATOR, **options).implied_wealth())


def implied_fx_by_currency(spark: SparkSession, root: str, **options) -> DataFrame:
    """Actual and implied rate, demand and predicted demand per currency and year."""
    study = Study(spark, root, **options)
    return implied.implied_fx_by_currency(implied.implied_fx_summary(study.implied_wealth()), study.shares())


def overweight_investor_years(spark: SparkSession, root: str, **options) -> DataFrame:
    """Investor-years whose predicted inside shares sum above 1."""
    study = Study(spark, root, **options)
    return implied.overweight_investor_years(study.implied_wealth(), study.shares())


def wealth_prediction_error(spark: SparkSession, root: str, **options) -> DataFrame:
    """Actual against implied wealth per investor-year."""
    study = Study(spark, root, **options)
    return implied.wealth_prediction_error(study.implied_wealth(), study.shares())


# --- relocation what-if ---------------------------------------------------


def host_self_distance(spark: SparkSession, root: str, **options) -> DataFrame:
    """The host country's internal distance."""
    study = Study(spark, root, **options)
    return whatif.host_self_distance(study.gravity, study.host)


def relocated_distances(spark: SparkSession, root: str, **options) -> DataFrame:
    """The distance overlay that moves the mover to the host's place."""
    return Study(spark, root, **options).relocated_distances


def whatif_holdings(spark: SparkSession, root: str, **options) -> DataFrame:
    """The mover's rows rescored with relocated distances."""
    return Study(spark, root, **options).whatif


def whatif_equity_holdings(spark: SparkSession, root: str, **options) -> DataFrame:
    """The mover's equity rows rescored with relocated distances by the equity fit."""
    return Study(spark, root, indicator=panel.EQUITY_INDICATOR, **options).whatif


def whatif_inflows(spark: SparkSession, root: str, **options) -> DataFrame:
    """Predicted and actual holdings in the mover per year."""
    study = Study(spark, root, **options)
    return whatif.whatif_inflows(study.whatif, study.mover)


def whatif_outflows(spark: SparkSession, root: str, **options) -> DataFrame:
    """Predicted and actual holdings of the mover per year."""
    study = Study(spark, root, **options)
    return whatif.whatif_outflows(study.whatif, study.mover)


def whatif_vs_baseline(spark: SparkSession, root: str, **options) -> DataFrame:
    """Relocated beside baseline predicted holdings of the mover."""
    study = Study(spark, root, **options)
    return whatif.whatif_vs_baseline(study.shares(), study.relocated_distances, study.fit(), study.mover)


def relocation_by_mover(spark: SparkSession, root: str, **options) -> DataFrame:
    """Predicted inflows of every issuer in turn, if it lay where the host does."""
    study = Study(spark, root, **options)
    issuers = groups.members(study.groups, "issuer")
    return whatif.relocation_by_mover(study.shares(), study.gravity, issuers, study.fit(), study.host)


def whatif_refit_coefficients(spark: SparkSession, root: str, **options) -> DataFrame:
    """The share regression refitted on the relocated panel."""
    study = Study(spark, root, **options)
    return model.fit_share_regression(study.relocated_shares).coefficients(spark)


# --- holdings between all countries ------------------------------------------


def holdings_valuation_and_flows(spark: SparkSession, root: str, **options) -> DataFrame:
    """Yearly changes in debt holdings, split into the exchange rate's effect and flows."""
    study = Study(spark, root, **options)
    years = [int(c[1:]) for c in period_columns(study.survey, "x")]
    return flows.valuation_and_flows(
        study.pair_holdings(study.indicator),
        flows.currency_by_year(study.inputs.currency_periods(), min(years), max(years)),
        flows.year_end_rates(study.inputs.fx_quarterly(), study.inputs.fx_withdrawn()),
    )


def mirror_holdings_check(spark: SparkSession, root: str, **options) -> DataFrame:
    """Debt assets reported by investors beside the liabilities derived for issuers."""
    return flows.mirror_holdings(Study(spark, root, **options).pair_holdings(panel.DEBT_INDICATOR, flows.LIABILITY_INDICATOR))


def haven_look_through(spark: SparkSession, root: str, **options) -> DataFrame:
    """Debt holdings traced through tax havens to the countries where these invest."""
    study = Study(spark, root, **options)
    pairs = study.pair_holdings(study.indicator).withColumnsRenamed({"country_iso3": "investor", "counterpart_iso3": "issuer"})
    return lookthrough.haven_look_through(pairs, groups.members(study.groups, "tax_haven"))


def holdings_blocs(spark: SparkSession, root: str, **options) -> DataFrame:
    """Blocs of countries tied by the debt they hold in each other, per year."""
    study = Study(spark, root, **options)
    pairs = study.pair_holdings(study.indicator).withColumnsRenamed({"country_iso3": "investor", "counterpart_iso3": "issuer"})
    return blocs.holdings_blocs(pairs)


def holdings_fx_elasticity(spark: SparkSession, root: str, **options) -> DataFrame:
    """How debt holdings respond to the issuer's exchange rate and GDP, net of pair and investor-year effects."""
    study = Study(spark, root, **options)
    pairs = study.pair_holdings(study.indicator).withColumnsRenamed({"country_iso3": "investor", "counterpart_iso3": "issuer"})
    return elasticity.holdings_fx_elasticity(spark, elasticity.holdings_panel(pairs, study.gravity, study.fx))


def survey_series_breaks(spark: SparkSession, root: str, **options) -> DataFrame:
    """Level shifts and changes of growth in every series of the survey."""
    return breaks.survey_series_breaks(breaks.series_values(Inputs(spark, root, **options).survey()))


# --- reports --------------------------------------------------------------


def report_share_fit(
    spark: SparkSession, root: str, investors: tuple[str, ...] = reports.REPORT_INVESTORS, **options
) -> DataFrame:
    """Actual and predicted shares of the chosen investors."""
    return reports.report_share_fit(Study(spark, root, **options).predicted(), investors)


def report_pair_series(
    spark: SparkSession, root: str, investor: str = reports.REPORT_PAIR[0], issuer: str = reports.REPORT_PAIR[1], **options
) -> DataFrame:
    """Yearly actual and predicted share of one investor-issuer pair."""
    return reports.report_pair_series(Study(spark, root, **options).predicted(), investor, issuer)


def report_fx_series(spark: SparkSession, root: str, issuer: str = reports.REPORT_ISSUER, **options) -> DataFrame:
    """Actual rate, implied rate and its reciprocal per year for one issuer."""
    return reports.report_fx_series(implied.implied_fx_summary(Study(spark, root, **options).implied_wealth()), issuer)


def report_flows(spark: SparkSession, root: str, **options) -> DataFrame:
    """Flows into and out of the mover, in billions, per year."""
    study = Study(spark, root, **options)
    inflows, outflows = (flow(study.whatif, study.mover) for flow in (whatif.whatif_inflows, whatif.whatif_outflows))
    return reports.report_flows(inflows, outflows)


# --- whole run -------------------------------------------------------------


def full_analysis_run(spark: SparkSession, root: str, **options) -> DataFrame:
    """Builds and writes every table; returns the implied rate table."""
    return run.full_analysis_run(spark, Inputs(spark, root, **options), tables_dir(spark, root))

