"""Two-stage least squares with fixed effects, from the same moments as the plain fit.

A regressor that the target itself moves gives a biased estimate. Instruments move
that regressor but reach the target through nothing else. The first stage fits
such regressors on the instruments and all other terms; the second stage fits the
target on what the first one explains. Both need only the joint cross-products of
regressors, instruments and effects, which one pass over the rows sums.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from crossfolio.operators.distributions import t_two_sided
from crossfolio.operators.regression import (
    cross_products,
    design_terms,
    independent_terms,
    matmul,
    matvec,
    moments_by_levels,
    spd_inverse,
    uncentre,
)

INSTRUMENTED_SCHEMA = (
    "term string, estimate double, std_error double, t_value double, p_value double,"
    " plain_estimate double, first_stage_f double"
)


def _left_over(xtx: np.ndarray, term: int, others: list[int]) -> float:
    """The squared norm of a term after projecting out ``others``."""
    kept = [others[i] for i in independent_terms(xtx[np.ix_(others, others)])]
    shared = xtx[kept, term]
    return float(xtx[term, term] - shared @ matvec(spd_inverse(xtx[np.ix_(kept, kept)]), shared))


def instrumented_fit(
    spark: SparkSession,
    panel: DataFrame,
    target: str,
    regressors: list[str],
    instruments: dict[str, str],
    effects: list[str],
    in_sample: Column,
) -> DataFrame:
    """One row per term: two-stage estimate and inference, beside the plain estimate on the same rows.

    ``instruments`` names an instrument column for each regressor that needs one;
    ``first_stage_f`` tells how strongly all of them together move that regressor
    (below about 10 they are too weak to trust). Terms that are aliased, or that
    the instruments can't tell apart, have no estimate. ``panel`` is read
    twice, so pass a materialised table. Raises ``ValueError`` on an empty sample.
    """
    added = list(instruments.values())
    columns = regressors + added
    levels, means, moments = moments_by_levels(panel, target, columns, effects, in_sample, [])
    terms, effect_terms = design_terms(columns, effects, levels)
    xtx, xty = cross_products(moments, columns, effects, terms, effect_terms)
    total = moments[()][0]
    n_obs, target_square = int(total["_n"]), total[f"_z{len(columns)}_{len(columns)}"]

    model = [i for i, t in enumerate(terms) if t not in added]
    model = [model[i] for i in independent_terms(xtx[np.ix_(model, model)])]
    # Instrumented terms come last, so that they are what weak instruments leave without an estimate.
    model.sort(key=lambda i: terms[i] in instruments)
    outside = [i for i, t in enumerate(terms) if t not in instruments]
    outside = [outside[i] for i in independent_terms(xtx[np.ix_(outside, outside)])]

    first = matmul(spd_inverse(xtx[np.ix_(outside, outside)]), xtx[np.ix_(outside, model)])
    explained = matmul(xtx[np.ix_(outside, model)].T, first)
    told_apart = independent_terms(explained, np.diag(xtx)[model])
    kept = [model[i] for i in told_apart]
    bread = spd_inverse(explained[np.ix_(told_apart, told_apart)])
    beta = matvec(bread, matvec(first.T, xty[outside])[told_apart])
    plain = matvec(spd_inverse(xtx[np.ix_(model, model)]), xty[model])

    # The residuals are those of the regressors themselves, not of their first stage.
    rss = max(float(target_square - 2 * beta @ xty[kept] + beta @ matvec(xtx[np.ix_(kept, kept)], beta)), 0.0)
    free = n_obs - len(kept)

    def uncentred(estimates: np.ndarray, at: list[int]) -> dict[str, float]:
        shift = np.where(np.array(at) == 0, means[-1], 0.0)
        return {terms[j]: float(v) for j, v in zip(at, matvec(uncentre(at, means, len(columns)), estimates) + shift)}

    transform = uncentre(kept, means, len(columns))
    spread = dict(zip((terms[j] for j in kept), np.diag(matmul(matmul(transform, bread), transform.T))))
    estimates, plain_estimates = uncentred(beta, kept), uncentred(plain, model)

    strength: dict[str, float] = {}
    base = [i for i in outside if terms[i] not in added]
    new, spare = len(outside) - len(base), n_obs - len(outside)
    for j in model:
        if terms[j] in instruments and new and spare > 0:
            without, left = _left_over(xtx, j, base), _left_over(xtx, j, outside)
            if left > 0:
                strength[terms[j]] = (without - left) / new / (left / spare)

    rows = []
    for term in (t for t in terms if t not in added):
        estimate, error, t_value, p_value = estimates.get(term), None, None, None
        if estimate is not None and free > 0 and rss * spread[term] > 0:
            error = math.sqrt(rss / free * spread[term])
            t_value = estimate / error
            p_value = t_two_sided(t_value, free)
        rows.append((term, estimate, error, t_value, p_value, plain_estimates.get(term), strength.get(term)))
    return spark.createDataFrame(rows, INSTRUMENTED_SCHEMA)
