"""How well a fixed-effects regression predicts groups that it has not seen.

The sums behind a fit are additive, so the fit without a group needs no new pass
over the other rows: each group's task takes its own sums from the whole
sample's and solves what is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfolio.operators.regression import (
    INTERCEPT,
    OlsFit,
    cross_products,
    moments_by_levels,
    solve_moments,
)


def holdout_errors(panel: DataFrame, fit: OlsFit, in_sample: Column, group: str) -> DataFrame:
    """One row per value of ``group``: the errors of a fit on all other values' rows.

    ``n_obs`` counts the group's sample rows and ``n_pred`` those predicted: rows
    whose effect levels also occur in other groups. Over these, ``rmse_out`` and
    ``bias_out`` are the root mean square and the mean of target minus
    prediction, and ``rmse_in`` the root mean square residual of ``fit``; null
    without predicted rows. A group's sample rows have to fit one task: for an
    issuer they are at most one per investor, year and currency.
    """
    target, regressors, effects = fit.target, fit.regressors, fit.effects
    columns = [*regressors, target]
    levels, means, moments = moments_by_levels(panel, target, regressors, effects, in_sample, [])
    scale = np.diag(cross_products(moments, regressors, effects, fit.terms, fit.effect_terms)[0]).copy()
    whole = {keys: [row.asDict() for row in rows] for keys, rows in moments.items()}

    def errors(own: pd.DataFrame) -> pd.DataFrame:
        others = _without(whole, own, columns, means)
        predicted = pd.Series(np.nan, index=own.index)
        if others[()]:
            left = solve_moments(others, target, regressors, effects, levels, means, scale)
            predicted = left.coef(INTERCEPT) + sum(left.coef(r) * own[r] for r in regressors)
            for e in effects:
                predicted += own[e].map({v: left.coef(left.effect_terms[e][v]) for v in left.sampled[e]}).astype(float)
        seen = predicted.notna()
        error = (own[target] - predicted)[seen]
        return pd.DataFrame(
            {
                group: own[group].iloc[:1],
                "n_obs": len(own),
                "n_pred": int(seen.sum()),
                "rmse_out": np.sqrt((error**2).mean()),
                "bias_out": error.mean(),
                "rmse_in": np.sqrt((own["_resid"][seen] ** 2).mean()),
            }
        )

    kind = panel.schema[group].dataType.simpleString()
    schema = f"{group} {kind}, n_obs bigint, n_pred bigint, rmse_out double, bias_out double, rmse_in double"
    rows = panel.where(in_sample).select(
        *dict.fromkeys([group, *effects]),
        *[F.col(c).cast("double").alias(c) for c in columns],
        (F.col(target) - fit.predict()).alias("_resid"),
    )
    return rows.groupBy(group).applyInPandas(errors, schema)


def _without(whole: dict, own: pd.DataFrame, columns: list[str], means: list[float]) -> dict:
    """The sums of ``whole`` less those of the rows ``own``; levels left without rows are dropped."""
    z = [own[c] - mean for c, mean in zip(columns, means)]
    products = {"_n": pd.Series(1, index=own.index)}
    for a in range(len(z)):
        products[f"_z{a}"] = z[a]
        products |= {f"_z{a}_{b}": z[a] * z[b] for b in range(a, len(z))}
    products = pd.DataFrame(products)
    left = {}
    for keys, rows in whole.items():
        # One constant key stands for the sums over all rows.
        by = [own[k] for k in keys] or [pd.Series(0, index=own.index)]
        sums = {v if isinstance(v, tuple) else (v,): s for v, s in products.groupby(by).sum().to_dict("index").items()}
        left[keys] = []
        for row in rows:
            less = sums.get(tuple(row[k] for k in keys) or (0,))
            row = row if less is None else row | {name: row[name] - value for name, value in less.items()}
            if row["_n"] > 0:
                left[keys].append(row)
    return left
