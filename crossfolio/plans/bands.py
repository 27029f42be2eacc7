"""How much the demand-implied rates depend on which investors are in the survey.

Investors are drawn anew with replacement, many times. A draw changes no
investor's shares, only how often its rows count in the regression and in
the issuers' demand. So each investor's part of the regression's moments is summed
once, and a draw weights the parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfolio.plans.model import REGRESSORS, TARGET, in_sample
from crossfolio.plans.panel import OTHER

#: With so many draws, a quantile's rank is off by less than 0.03 in all but one of a billion cases.
DRAWS = 2000
#: The share panel has at most investors x issuers x years rows; beyond this it is not sent to every task.
MAX_PANEL_ROWS = 5_000_000


class DrawnPanel:
    """The share panel as arrays, to compute implied rates for any weights of the investors."""

    def __init__(self, panel: pd.DataFrame, other: str = OTHER):
        self.investor, self.names = pd.factorize(panel["investor"])
        self.drawn = np.flatnonzero(self.names != other)
        self.cell, cells = pd.factorize(pd.MultiIndex.from_frame(panel[["issuer", "year"]]))
        self.cells = list(cells)
        self.spell = pd.factorize(pd.MultiIndex.from_frame(panel[["investor", "year"]]))[0]
        self.size = len(self.names)
        number = lambda c: panel[c].to_numpy(dtype=float, na_value=np.nan)
        self.fx, self.base, self.base_share = number("fx"), number("base"), number("base_share")
        self.holding = np.where(panel["investor"] == other, 0.0, np.nan_to_num(number("holding")))
        self.sample = np.flatnonzero(panel["sampled"])

        years = pd.get_dummies(panel["year"].iloc[self.sample]).to_numpy(dtype=float)
        x = np.column_stack([*(number(c)[self.sample] for c in REGRESSORS), years, number(TARGET)[self.sample]])
        who = self.investor[self.sample]
        counts = np.maximum(np.bincount(who, minlength=self.size), 1)
        means = np.stack([np.bincount(who, c, self.size) for c in x.T], axis=1) / counts[:, None]
        within = x - means[who]  # investor effects take each investor's means away
        scale = np.sqrt((within**2).sum(axis=0))
        self.x, self.mean_y = within[:, :-1] / np.where(scale > 0, scale, 1)[:-1], means[who, -1]
        y = within[:, -1]
        order = np.argsort(who, kind="stable")
        starts = np.searchsorted(who[order], np.arange(self.size + 1))
        parts = [order[a:b] for a, b in zip(starts, starts[1:])]
        self.xx = np.stack([self.x[p].T @ self.x[p] for p in parts])
        self.xy = np.stack([self.x[p].T @ y[p] for p in parts])

    def implied(self, weights: np.ndarray) -> np.ndarray:
        """Each issuer-year's implied rate when investor ``i`` counts ``weights[i]`` times; NaN if undefined."""
        # Collinear terms have many solutions, all with the same fitted values.
        slopes = np.linalg.lstsq(np.tensordot(weights, self.xx, 1), weights @ self.xy, rcond=1e-11)[0]
        share = np.exp(self.mean_y + self.x @ slopes) * self.base_share[self.sample]
        outside = 1.0 - np.bincount(self.spell[self.sample], share, self.spell.max() + 1)[self.spell[self.sample]]
        with np.errstate(divide="ignore", invalid="ignore"):
            holding = np.where(outside > 0, self.base[self.sample] / outside * share, 0.0)
            times = weights[self.investor]
            sums = lambda of, rows=slice(None): np.bincount(self.cell[rows], times[rows] * of, len(self.cells))
            demand, rows = sums(self.holding), sums(1.0)
            fx = np.where(sums(np.isnan(self.fx)) > 0, np.nan, sums(np.nan_to_num(self.fx)) / rows)
            return np.where(demand != 0, fx / demand * sums(holding, self.sample), np.nan)

    def choice(self, seed: int) -> np.ndarray:
        """How often each investor counts when as many as there are get picked at random; others stay as they are."""
        weights = np.ones(self.size)
        n = len(self.drawn)
        weights[self.drawn] = np.random.default_rng(seed).multinomial(n, np.full(n, 1.0 / n)) if n else 0
        return weights


def implied_fx_bands(spark: SparkSession, shares: DataFrame, summary: DataFrame, level: float = 0.9, draws: int = DRAWS) -> DataFrame:
    """Implied rates per issuer and year with the band that holds ``level`` of the draws.

    ``shares`` is a materialised share panel and ``summary`` its implied rates. Every
    task gets the panel, whose size is checked, and computes some of the draws.
    """
    columns = ["investor", "issuer", "year", "holding", "fx", "base", "base_share", TARGET, *REGRESSORS]
    if shares.count() > MAX_PANEL_ROWS:
        raise ValueError(f"a share panel of over {MAX_PANEL_ROWS} rows is too large to draw from")
    panel = spark.sparkContext.broadcast(shares.select(*columns, in_sample().alias("sampled")).toPandas())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        drawn = DrawnPanel(panel.value) if len(panel.value) else None
        for batch in batches:
            for seed in batch["id"] if drawn else []:
                issuer, year = zip(*drawn.cells)
                yield pd.DataFrame({"issuer": issuer, "year": year, "drawn_fx": drawn.implied(drawn.choice(seed))})

    tasks = spark.sparkContext.defaultParallelism
    drawn = spark.range(0, draws, 1, tasks).mapInPandas(run, "issuer string, year int, drawn_fx double")
    tail = (1.0 - level) / 2
    bands = (
        drawn.where("not isnan(drawn_fx)")
        .groupBy("issuer", "year")
        .agg(F.percentile("drawn_fx", F.lit(tail)).alias("pred_fx_low"), F.percentile("drawn_fx", F.lit(1 - tail)).alias("pred_fx_high"))
    )
    return summary.select("issuer", "year", "pred_fx").join(bands, ["issuer", "year"], "left")
