"""Poisson pseudo-likelihood with fixed effects, from distributed moments.

The mean is ``exp(1 + regressors + effect dummies)``, so targets of zero stay in
the sample. Each Newton step sums the weighted cross-products of the design in
one pass over the rows, as :mod:`crossfolio.operators.regression` does for least
squares: at most one row per pair of effect levels reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfolio.operators.regression import (
    cross_products,
    design_terms,
    independent_terms,
    matmul,
    matvec,
    moments_by_levels,
    spd_inverse,
    sums_by_levels,
    uncentre,
)

# A step that changes no standardised estimate by more than this is the last;
# steps shrink quadratically, so what remains is rounding.
LAST_STEP = 1e-8
# Without finite estimates some terms move by about 1 in every step for ever.
MOST_STEPS = 100


def fit_poisson(
    panel: DataFrame, target: str, regressors: list[str], effects: list[str], in_sample: Column
) -> list[tuple[str, float | None, float | None]]:
    """``(term, estimate, robust standard error)`` of every term, in order.

    Rows of effect levels whose targets are all 0 are left out, as their effect
    would be minus infinity. Levels are those of the whole ``panel``; aliased
    terms have None twice. Raises ``ValueError`` if no finite estimates exist.
    ``panel`` is read once per step, so pass a materialised table.
    """
    k = len(regressors)
    largest = sums_by_levels(panel.where(in_sample), effects, [[e] for e in effects], [F.max(target).alias("_max")])
    for e in effects:
        in_sample = in_sample & F.col(e).isin([row[e] for row in largest[(e,)] if row["_max"] > 0])
    levels, means, moments = moments_by_levels(panel, target, regressors, effects, in_sample, [])
    terms, effect_terms = design_terms(regressors, effects, levels)
    xtx, _ = cross_products(moments, regressors, effects, terms, effect_terms)
    kept = independent_terms(xtx)
    spread = np.array([np.sqrt(xtx[j, j] / xtx[0, 0]) if 0 < j <= k else 1.0 for j in kept])
    rows = panel.where(in_sample)
    z = [F.col(r) - F.lit(mean) for r, mean in zip(regressors, means)]

    def linear(beta: np.ndarray) -> Column:
        value = {terms[j]: float(b) for j, b in zip(kept, beta)}
        total = F.lit(value[terms[0]])
        for r, column in zip(regressors, z):
            total = total + F.lit(value.get(r, 0.0)) * column
        for e in effects:
            pairs = [F.lit(v) for level, term in effect_terms[e].items() for v in (level, value.get(term, 0.0))]
            total = total + F.element_at(F.create_map(*pairs), F.col(e))
        return total

    def weighted(beta: np.ndarray, squared_errors: bool = False) -> tuple[np.ndarray, np.ndarray, float]:
        """The cross-products weighted by the mean or the squared error, the score and the likelihood."""
        scored = rows.withColumn("_eta", linear(beta)).withColumn("_mu", F.exp("_eta"))
        error = F.col(target) - F.col("_mu")
        weight = error * error if squared_errors else F.col("_mu")
        sums = [
            F.sum(weight).alias("_n"),
            F.sum(error).alias(f"_z{k}"),
            F.sum(F.col(target) * F.col("_eta") - F.col("_mu")).alias("_likelihood"),
        ]
        for a in range(k):
            sums += [F.sum(weight * z[a]).alias(f"_z{a}"), F.sum(error * z[a]).alias(f"_z{a}_{k}")]
            sums += [F.sum(weight * z[a] * z[b]).alias(f"_z{a}_{b}") for b in range(a, k)]
        found = sums_by_levels(scored, effects, [list(s) for s in moments], sums)
        products, score = cross_products(found, regressors, effects, terms, effect_terms)
        return products[np.ix_(kept, kept)], score[kept], found[()][0]["_likelihood"]

    beta = np.zeros(len(kept))
    beta[0] = np.log(means[k])
    before, best = beta, -np.inf
    for _ in range(MOST_STEPS):
        information, score, likelihood = weighted(beta)
        if not likelihood >= best - 1e-9 * abs(best if np.isfinite(best) else 0.0):
            beta = (before + beta) / 2  # the step went too far
            continue
        if len(independent_terms(information)) < len(kept):
            break
        inverse = spd_inverse(information)
        step = matvec(inverse, score)
        before, best, beta = beta, likelihood, beta + step
        if np.max(np.abs(step) * spread) < LAST_STEP:
            transform = uncentre(kept, means, k)
            bread = matmul(transform, inverse)
            covariance = matmul(matmul(bread, weighted(beta, squared_errors=True)[0]), bread.T)
            estimates = matvec(transform, beta)
            found = {terms[j]: (float(estimates[i]), float(np.sqrt(max(covariance[i, i], 0.0)))) for i, j in enumerate(kept)}
            return [(t, *found.get(t, (None, None))) for t in terms]
    raise ValueError("no finite estimates: some terms separate zero targets from the others")
