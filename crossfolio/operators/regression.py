"""Ordinary least squares with fixed effects, from distributed moments.

The design is ``target ~ 1 + regressors + dummies(effect_1) + dummies(effect_2) ...``
with one 0/1 column per level of every effect. Instead of building that dense
matrix, the fit sums the entries of its cross-product: totals over the sample,
sums per level of each effect, and row counts per pair of levels of two
effects. Only these sums reach the driver, at most one row per pair of levels
whatever the number of rows and of effects.

Terms are taken in order; a term that is a linear combination of the terms
kept before it is *aliased*: it gets no estimate and counts as 0 when scoring.
With an intercept, the last level present of every effect, and every level
absent from the sample, are aliased.

Regressors and the target are centred on their sample means before the
cross-products are summed, which keeps the normal equations well conditioned;
the intercept and its covariance are mapped back afterwards.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossfolio.operators.distributions import f_upper, t_two_sided

INTERCEPT = "(Intercept)"

# A term is aliased when what is left of its squared norm, after projecting out
# the terms before it, is no more than rounding leaves: this many units in the
# last place for each term.
ALIAS_ROUNDING = 512.0

COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("t_value", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
    ]
)


@dataclass
class OlsFit:
    """A fitted model: terms in order, estimates (None when aliased) and inference."""

    target: str
    regressors: list[str]
    effects: list[str]
    levels: dict[str, list]
    terms: list[str]
    estimate: dict[str, float | None]
    std_error: dict[str, float | None]
    t_value: dict[str, float | None]
    p_value: dict[str, float | None]
    n_obs: int
    rank: int
    rss: float
    tss: float
    effect_terms: dict[str, dict] = field(default_factory=dict)
    sampled: dict[str, set] = field(default_factory=dict)  # levels with sample rows, by effect
    kept: list[str] = field(default_factory=list)
    bread: np.ndarray | None = None  # (X'X)^-1 over the kept terms, in their order

    @property
    def df_residual(self) -> int:
        return self.n_obs - self.rank

    def coef(self, term: str) -> float:
        """Estimate used for scoring: aliased terms count as 0."""
        value = self.estimate.get(term)
        return 0.0 if value is None else value

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """One row per term: estimate, std_error, t_value, p_value (NULL when aliased)."""
        rows = [
            (t, self.estimate[t], self.std_error[t], self.t_value[t], self.p_value[t]) for t in self.terms
        ]
        return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)

    def effect_value(self, effect: str) -> Column:
        """The effect's coefficient for each row's level; NULL for a level without sample rows."""
        pairs = []
        for level in sorted(self.sampled[effect]):
            pairs += [F.lit(level), F.lit(self.coef(self.effect_terms[effect][level]))]
        if not pairs:
            return F.lit(None).cast("double")
        return F.try_element_at(F.create_map(*pairs), F.col(effect))

    def predict(self) -> Column:
        """Fitted value as a column expression over the regressor and effect columns."""
        expr = F.lit(self.coef(INTERCEPT))
        for r in self.regressors:
            b = self.coef(r)
            if b != 0.0:
                expr = expr + F.lit(b) * F.col(r)
        for e in self.effects:
            expr = expr + self.effect_value(e)
        return expr

    def summary(self) -> dict:
        """Sample size, rank, residual standard error, R squared and the F test."""
        df_res = self.df_residual
        sigma = math.sqrt(self.rss / df_res) if df_res > 0 else None
        r2 = 1.0 - self.rss / self.tss if self.tss > 0 else None
        adj = 1.0 - (1.0 - r2) * (self.n_obs - 1) / df_res if (r2 is not None and df_res > 0) else None
        f_stat = f_p = None
        if df_res > 0 and self.rank > 1 and self.rss > 0:
            f_stat = ((self.tss - self.rss) / (self.rank - 1)) / (self.rss / df_res)
            f_p = f_upper(f_stat, self.rank - 1, df_res)
        return {
            "n_obs": self.n_obs,
            "rank": self.rank,
            "df_residual": df_res,
            "sigma": sigma,
            "r_squared": r2,
            "adj_r_squared": adj,
            "f_statistic": f_stat,
            "f_p_value": f_p,
        }


def sums_by_levels(df: DataFrame, keys: list[str], sets: list[list[str]], sums: list[Column]) -> dict[tuple, list]:
    """The sums over each set of keys, in one pass; rows by the set they belong to."""
    marks = [F.grouping(k).alias(f"_all_{k}") for k in keys]
    found: dict[tuple, list] = {tuple(s): [] for s in sets}
    grouped = df.groupingSets([[F.col(k) for k in s] for s in sets], *[F.col(k) for k in keys])
    for row in grouped.agg(*marks, *sums).collect():
        found[tuple(k for k in keys if not row[f"_all_{k}"])].append(row)
    return found


def fit_fixed_effects(
    panel: DataFrame,
    target: str,
    regressors: list[str],
    effects: list[str],
    in_sample: Column,
) -> OlsFit:
    """Fits OLS on the rows of ``panel`` where ``in_sample`` holds.

    Effect levels are those of the whole ``panel``; levels without sample rows
    are aliased. ``panel`` is read twice (levels and means, then moments),
    so pass a materialised table.
    """
    levels, means, moments = moments_by_levels(panel, target, regressors, effects, in_sample, [])
    return solve_moments(moments, target, regressors, effects, levels, means)


def fit_fixed_effects_by(
    panel: DataFrame,
    target: str,
    regressors: list[str],
    effects: list[str],
    in_sample: Column,
    by: str,
) -> dict:
    """One fit per value of ``by``, from a single pass of cell moments.

    The moments are summed for each value of ``by`` apart, so a fit per year
    costs the same Spark work as one fit. Effect levels are those of the whole
    ``panel``; levels absent from a group are aliased in its fit. Groups whose
    sample is empty get no fit.
    """
    levels, means, moments = moments_by_levels(panel, target, regressors, effects, in_sample, [by])
    groups: dict = {}
    for keys, rows in moments.items():
        for row in rows:
            groups.setdefault(row[by], {k: [] for k in moments})[keys].append(row)
    return {
        value: solve_moments(own, target, regressors, effects, levels, means)
        for value, own in sorted((item for item in groups.items() if item[0] is not None), key=lambda item: item[0])
    }


def moments_by_levels(
    panel: DataFrame, target: str, regressors: list[str], effects: list[str], in_sample: Column, by: list[str]
) -> tuple[dict[str, list], list[float], dict[tuple, list]]:
    """Effect levels, sample means and centred sums, apart for each value of ``by``.

    The sums are over the sample, over each effect's levels and over the pairs
    of levels of two effects; keyed by the effects that they are apart for.
    """
    columns = regressors + [target]
    sums = [F.sum(F.when(in_sample, F.col(c))).alias(f"_s{i}") for i, c in enumerate(columns)]
    count = F.count(F.when(in_sample, 1)).alias("_n")
    first = sums_by_levels(panel, effects, [[]] + [[e] for e in effects], [count, *sums])
    levels = {e: sorted(r[e] for r in first[(e,)] if r[e] is not None) for e in effects}
    total = first[()][0] if first[()] else None
    if total is None or total["_n"] == 0:
        raise ValueError("the estimation sample is empty")
    means = [(total[f"_s{i}"] or 0.0) / total["_n"] for i in range(len(columns))]

    z = [F.col(c) - F.lit(mean) for c, mean in zip(columns, means)]
    products = [F.count(F.lit(1)).alias("_n")]
    for a in range(len(z)):
        products.append(F.sum(z[a]).alias(f"_z{a}"))
        for b in range(a, len(z)):
            products.append(F.sum(z[a] * z[b]).alias(f"_z{a}_{b}"))
    keys = list(effects) + [c for c in by if c not in effects]
    sets = [()] + [(e,) for e in effects] + list(combinations(effects, 2))
    whole = {s: tuple(k for k in keys if k in s or k in by) for s in sets}
    found = sums_by_levels(panel.where(in_sample), keys, [list(s) for s in dict.fromkeys(whole.values())], products)
    return levels, means, {s: found[whole[s]] for s in sets}


def design_terms(regressors: list[str], effects: list[str], levels: dict[str, list]) -> tuple[list[str], dict[str, dict]]:
    """All terms in order (intercept, regressors, each effect's levels ascending), and the terms by level."""
    effect_terms = {e: {level: f"{e}_{level}" for level in levels[e]} for e in effects}
    return [INTERCEPT, *regressors, *(t for e in effects for t in effect_terms[e].values())], effect_terms


def cross_products(moments, regressors, effects, terms, effect_terms) -> tuple[np.ndarray, np.ndarray]:
    """X'X and X'y over ``terms`` from the sums of :func:`moments_by_levels`, or weighted ones of the same names."""
    k = len(regressors)
    total = moments[()][0]
    index = {t: i for i, t in enumerate(terms)}
    xtx = np.zeros((len(terms), len(terms)))
    xty = np.zeros(len(terms))
    # Core block: index 0 is the intercept, 1..k are the regressors.
    xtx[0, 0], xty[0] = total["_n"], total[f"_z{k}"]
    for a in range(k):
        xtx[0, a + 1] = total[f"_z{a}"]
        xty[a + 1] = total[f"_z{a}_{k}"]
        for b in range(a, k):
            xtx[a + 1, b + 1] = total[f"_z{a}_{b}"]
    for e in effects:
        for row in moments[(e,)]:
            c = index[effect_terms[e][row[e]]]
            xtx[c, c] = xtx[0, c] = row["_n"]
            for a in range(k):
                xtx[a + 1, c] = row[f"_z{a}"]
            xty[c] = row[f"_z{k}"]
    for one, other in combinations(effects, 2):
        for row in moments[(one, other)]:
            xtx[index[effect_terms[one][row[one]]], index[effect_terms[other][row[other]]]] = row["_n"]
    # All blocks were filled above the diagonal only.
    return np.triu(xtx) + np.triu(xtx, 1).T, xty


def independent_terms(xtx: np.ndarray, scale: np.ndarray | None = None) -> list[int]:
    """The terms that are no linear combination of the terms kept before them.

    Kept terms are eliminated in order; a term whose remaining pivot is
    negligible next to its own squared norm is aliased. ``scale`` gives larger
    norms where the entries carry the rounding of larger sums.
    """
    p = len(xtx)
    work = xtx.copy()
    norms = np.diag(xtx)
    scale = norms if scale is None else scale
    kept: list[int] = []
    tolerance = ALIAS_ROUNDING * p * np.finfo(float).eps
    for j in range(p):
        pivot = work[j, j]
        if norms[j] <= 0.0 or pivot <= tolerance * scale[j]:
            continue
        kept.append(j)
        if j + 1 < p:
            factor = work[j + 1:, j] / pivot
            work[j + 1:, j + 1:] -= np.multiply.outer(factor, work[j, j + 1:])
    return kept


def uncentre(kept: list[int], means: list[float], k: int) -> np.ndarray:
    """Maps estimates on centred regressors to the regressors themselves: only the intercept changes."""
    transform = np.eye(len(kept))
    pos = {j: i for i, j in enumerate(kept)}
    if 0 in pos:
        for a in range(k):
            if a + 1 in pos:
                transform[pos[0], pos[a + 1]] = -means[a]
    return transform


def solve_moments(moments, target, regressors, effects, levels, means, scale: np.ndarray | None = None) -> OlsFit:
    """The fit from sums centred on ``means`` (any constants: the intercept is mapped back)."""
    k = len(regressors)
    total = moments[()][0]
    n_obs = int(total["_n"])
    yty = total[f"_z{k}_{k}"]
    terms, effect_terms = design_terms(regressors, effects, levels)
    xtx, xty = cross_products(moments, regressors, effects, terms, effect_terms)
    sampled = {e: {row[e] for row in moments[(e,)]} for e in effects}
    kept = independent_terms(xtx, scale)
    m = len(kept)
    gram = xtx[np.ix_(kept, kept)]
    xtx_inv = spd_inverse(gram)
    beta_c = matvec(xtx_inv, xty[kept])
    rss = max(yty - float(np.sum(beta_c * xty[kept])), 0.0)
    # Total sum of squares about the sample's own mean; the centring constant
    # is that mean for a single fit, and the whole sample's mean for a group.
    y_sum = float(total[f"_z{k}"])
    tss = max(yty - y_sum * y_sum / n_obs, 0.0)
    df_res = n_obs - m
    sigma2 = rss / df_res if df_res > 0 else float("nan")

    # Map the centred intercept back: b0 = b0c + mean(y) - sum(b_k mean(x_k)).
    transform = uncentre(kept, means, k)
    shift = np.where(np.array(kept) == 0, means[k], 0.0)
    beta = matvec(transform, beta_c) + shift
    cov = sigma2 * matmul(matmul(transform, xtx_inv), transform.T)

    estimate: dict[str, float | None] = {t: None for t in terms}
    std_error: dict[str, float | None] = {t: None for t in terms}
    t_value: dict[str, float | None] = {t: None for t in terms}
    p_value: dict[str, float | None] = {t: None for t in terms}
    for i, j in enumerate(kept):
        t = terms[j]
        estimate[t] = float(beta[i])
        var = cov[i, i]
        if df_res > 0 and var > 0 and math.isfinite(var):
            se = math.sqrt(var)
            std_error[t] = se
            t_value[t] = estimate[t] / se
            p_value[t] = t_two_sided(t_value[t], df_res)
    return OlsFit(
        target=target,
        regressors=list(regressors),
        effects=list(effects),
        levels=levels,
        terms=terms,
        estimate=estimate,
        std_error=std_error,
        t_value=t_value,
        p_value=p_value,
        n_obs=n_obs,
        rank=m,
        rss=rss,
        tss=tss,
        effect_terms=effect_terms,
        sampled=sampled,
        kept=[terms[j] for j in kept],
        bread=matmul(matmul(transform, xtx_inv), transform.T),
    )


def clustered_inference(spark: SparkSession, panel: DataFrame, fit: OlsFit, in_sample: Column, cluster: str) -> DataFrame:
    """Term inference of ``fit`` with standard errors clustered by the effect ``cluster``.

    The covariance is the sandwich (X'X)^-1 M (X'X)^-1, where M sums over
    clusters the outer product of each cluster's score X_g' e_g, scaled by
    G/(G-1) * (N-1)/(N-K) for G clusters; t tests use G-1 degrees of freedom.
    A cluster's score has the sums of the residual and of residual times each
    regressor over the cluster, and of the residual over its rows of each level
    of the other effects: one aggregation over the sample rows, with at most
    one row per pair of levels to the driver, as for the fit itself.
    """
    if cluster not in fit.effects:
        raise ValueError(f"cluster {cluster!r} is not one of the fit's effects {fit.effects}")
    resid = F.col(fit.target) - fit.predict()
    sums = [F.sum(resid).alias("_e")] + [
        F.sum(F.col(r) * resid).alias(f"_xe{i}") for i, r in enumerate(fit.regressors)
    ]
    others = [e for e in fit.effects if e != cluster]
    sets = [[k for k in fit.effects if k in (cluster, e)] for e in [cluster, *others]]
    found = sums_by_levels(panel.where(in_sample), fit.effects, sets, sums)
    index = {t: i for i, t in enumerate(fit.kept)}
    scores: dict = {}
    for row in found[(cluster,)]:
        score = scores[row[cluster]] = np.zeros(len(fit.kept))
        parts = {INTERCEPT: "_e", fit.effect_terms[cluster][row[cluster]]: "_e"}
        for term, part in (parts | {r: f"_xe{i}" for i, r in enumerate(fit.regressors)}).items():
            if term in index:
                score[index[term]] = row[part]
    for e, keys in zip(others, sets[1:]):
        for row in found[tuple(keys)]:
            term = fit.effect_terms[e][row[e]]
            if term in index:
                scores[row[cluster]][index[term]] = row["_e"]
    n_clusters = len(scores)
    rows = []
    if n_clusters > 1 and fit.df_residual > 0:
        meat = np.zeros((len(fit.kept), len(fit.kept)))
        for score in scores.values():
            meat += np.multiply.outer(score, score)
        factor = n_clusters / (n_clusters - 1) * (fit.n_obs - 1) / fit.df_residual
        cov = factor * matmul(matmul(fit.bread, meat), fit.bread)
    else:
        cov = None
    for t in fit.terms:
        est, se, tv, pv = fit.estimate[t], None, None, None
        if est is not None and cov is not None:
            var = cov[index[t], index[t]]
            if var > 0 and math.isfinite(var):
                se = math.sqrt(var)
                tv = est / se
                pv = t_two_sided(tv, n_clusters - 1)
        rows.append((t, est, se, tv, pv))
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


# The driver-side algebra uses element-wise NumPy only. These matrices have
# one row per term (about a hundred), and threaded BLAS calls next to a busy
# Spark JVM can stall for minutes on a shared machine.


def spd_inverse(a: np.ndarray) -> np.ndarray:
    """Inverse of a symmetric positive definite matrix by Gauss-Jordan elimination."""
    n = a.shape[0]
    aug = np.hstack([a.astype(float), np.eye(n)])
    for i in range(n):
        aug[i] /= aug[i, i]
        column = aug[:, i].copy()
        column[i] = 0.0
        aug -= np.multiply.outer(column, aug[i])
    return aug[:, n:]


def matvec(a: np.ndarray, v: np.ndarray) -> np.ndarray:
    return np.einsum("ij,j->i", a, v, optimize=False)


def matmul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,jk->ik", a, b, optimize=False)
