"""One study folder's tables, built on demand and shared within a job.

A ``Study`` holds the lazily built DataFrames of one input folder, so a job
that needs, say, the share panel and the fit builds the panel once. Small
intermediates that are read more than once are materialised to the
checkpoint folder: the country crosswalk and the country groups (counted
before they are broadcast) and the share panels (read by every regression
pass and every scoring). The plan from the survey scan to
the bilateral aggregation is one lazy plan, so filters and column pruning
reach the scan.

``indicator`` picks the survey indicator analysed: total debt securities by
default, or total equity for the same pipeline over equity holdings. Options
for reading, such as ``csv=True``, are those of
:class:`~crossfolio.sources.tables.Inputs`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crossfolio.operators.regression import OlsFit
from crossfolio.plans import covariates, flows, groups, implied, ingest, model, panel, shares, whatif
from crossfolio.session import materialize
from crossfolio.sources.tables import Inputs


class Study:
    """Lazily built tables of the study under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        mover: str = whatif.MOVER,
        host: str = whatif.HOST,
        indicator: str = panel.DEBT_INDICATOR,
        **reading,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, root, **reading)
        self.indicator = indicator
        self.mover = mover
        self.host = host
        self._shares: dict[str, DataFrame] = {}
        self._fits: dict[str, OlsFit] = {}

    # raw inputs -------------------------------------------------------
    @cached_property
    def survey(self) -> DataFrame:
        return self.inputs.survey()

    @cached_property
    def economies(self) -> DataFrame:
        return self.inputs.economies()

    @cached_property
    def economies_rows(self) -> int:
        return self.economies.count()

    # ingest -----------------------------------------------------------
    @cached_property
    def crosswalk(self) -> DataFrame:
        return materialize(ingest.country_crosswalk(self.survey, self.economies, economies_rows=self.economies_rows))

    @cached_property
    def crosswalk_rows(self) -> int:
        return self.crosswalk.count()

    @cached_property
    def holdings(self) -> DataFrame:
        """All long holdings (every indicator, sector and year)."""
        return ingest.build_holdings(self.survey, self.crosswalk, crosswalk_rows=self.crosswalk_rows)

    @cached_property
    def analysed_holdings(self) -> DataFrame:
        """Long holdings of the analysed indicator, sectors and years only.

        The same rows that filtering :attr:`holdings` would give, but the
        filters are applied to survey rows and year columns before the
        reshape, so the scan skips the rest.
        """
        return ingest.build_holdings(
            self.survey,
            self.crosswalk,
            years=range(panel.FIRST_YEAR, panel.LAST_YEAR + 1),
            where=panel.holdings_filter(self.indicator),
            crosswalk_rows=self.crosswalk_rows,
        )

    def pair_holdings(self, *indicators: str) -> DataFrame:
        """Total holdings per indicator between all resolved countries, every year."""
        return flows.pair_holdings(self.survey, self.crosswalk, list(indicators), self.crosswalk_rows)

    @cached_property
    def groups(self) -> DataFrame:
        """The country groups, materialised: both member joins and the haven filter read them."""
        return materialize(
            groups.country_groups(self.inputs.country_roles(), self.economies, economies_rows=self.economies_rows)
        )

    @cached_property
    def group_rows(self) -> int:
        return self.groups.count()

    # covariates -------------------------------------------------------
    @cached_property
    def gravity(self) -> DataFrame:
        return covariates.build_gravity(self.inputs.gravity_pairs())

    @cached_property
    def fx(self) -> DataFrame:
        return covariates.build_year_end_fx(self.inputs.fx_quarterly(), self.inputs.currency_map())

    # panel ------------------------------------------------------------
    @cached_property
    def bilateral(self) -> DataFrame:
        return panel.bilateral_from_survey(
            self.survey,
            self.crosswalk,
            self.groups,
            indicator=self.indicator,
            crosswalk_rows=self.crosswalk_rows,
            group_rows=self.group_rows,
        )

    @cached_property
    def panel(self) -> DataFrame:
        return panel.merged_panel(self.bilateral, self.gravity, self.fx)

    def shares(self, base: str = "inside") -> DataFrame:
        """The share panel, materialised: it feeds the fit and every scoring."""
        if base not in self._shares:
            self._shares[base] = materialize(shares.portfolio_shares(self.panel, base))
        return self._shares[base]

    def fit(self, base: str = "inside") -> OlsFit:
        if base not in self._fits:
            self._fits[base] = model.fit_share_regression(self.shares(base))
        return self._fits[base]

    def predicted(self, base: str = "inside") -> DataFrame:
        return model.predicted_shares(self.shares(base), self.fit(base))

    def implied_wealth(self, base: str = "inside") -> DataFrame:
        return implied.implied_wealth(self.predicted(base))

    # what-if ----------------------------------------------------------
    @cached_property
    def relocated_distances(self) -> DataFrame:
        return whatif.relocated_distances(self.gravity, self.mover, self.host)

    @cached_property
    def whatif(self) -> DataFrame:
        return whatif.whatif_holdings(self.shares(), self.relocated_distances, self.fit(), self.mover)

    @cached_property
    def relocated_shares(self) -> DataFrame:
        return materialize(whatif.relocate(self.shares(), self.relocated_distances))
