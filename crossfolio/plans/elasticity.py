"""How holdings respond to the issuer's exchange rate and GDP over time.

``ln(holding)`` is fitted on ``ln(fx)`` and ``gdp`` with an effect for every pair of
countries and for every investor's year. Both kinds of effects lie within one
investor, so each investor's rows are cleared of them on their own: no
effect leaves its task, however many there are, and no iteration is needed. What
remains is summed per issuer, the cluster of the standard errors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TERMS = ["ln_fx", "gdp"]
_SUMS = ["n", "aa", "ab", "bb", "ay", "by", "raw_a", "raw_b"]
#: A term whose squares shrink to this share of themselves is explained fully.
_EXPLAINED = 1e-20


def without_effects(values: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Residuals of columns after least squares on two sets of effects, given as numbers from 0 on."""

    def centred(columns: np.ndarray) -> np.ndarray:
        means = np.stack([np.bincount(one, c) for c in columns.T], axis=1) / np.bincount(one)[:, None]
        return columns - means[one]

    values = centred(centred(values))  # twice, as the first pass leaves rounding behind
    dummies = centred(np.eye(other.max() + 1)[other])
    for _ in range(2):
        values = values - dummies @ np.linalg.lstsq(dummies, values, rcond=1e-10)[0]
    return values


def holdings_panel(pairs: DataFrame, gravity: DataFrame, fx: DataFrame) -> DataFrame:
    """Positive holdings between all countries with the issuer's GDP and rate, as logs."""
    rates = fx.where(F.col("issuer").isNotNull() & (F.col("fx") > 0)).select("issuer", "year", F.ln("fx").alias("ln_fx"))
    return (
        pairs.where("holding > 0")
        .join(gravity.select("investor", "issuer", "year", "gdp"), ["investor", "issuer", "year"])
        .join(rates, ["issuer", "year"])
        .where("gdp is not null")
        .select("investor", "issuer", "year", F.ln("holding").alias("ln_holding"), *TERMS)
    )


def holdings_fx_elasticity(spark: SparkSession, panel: DataFrame) -> DataFrame:
    """Estimates and standard errors clustered by issuer, one row per term.

    ``panel`` is that of :func:`holdings_panel`. An investor has at most issuers times
    years rows, which one task clears of effects. A term that the effects and the terms
    before it explain fully has no estimate.
    """

    def moments(rows: pd.DataFrame) -> pd.DataFrame:
        issuer, names = pd.factorize(rows["issuer"])
        raw = rows[[*TERMS, "ln_holding"]].to_numpy(dtype=float)
        a, b, y = without_effects(raw, issuer, pd.factorize(rows["year"])[0]).T
        products = [np.ones(len(a)), a * a, a * b, b * b, a * y, b * y, raw[:, 0] ** 2, raw[:, 1] ** 2]
        return pd.DataFrame({"issuer": names} | {s: np.bincount(issuer, p, len(names)) for s, p in zip(_SUMS, products)})

    schema = "issuer string, " + ", ".join(f"{s} double" for s in _SUMS)
    by_issuer = panel.groupBy("investor").applyInPandas(moments, schema).groupBy("issuer").agg(*[F.sum(s).alias(s) for s in _SUMS])
    sums = np.array([[row[s] for s in _SUMS] for row in by_issuer.collect()]).reshape(-1, len(_SUMS))  # one row per issuer
    n, aa, ab, bb, ay, by, raw_a, raw_b = sums.sum(axis=0)
    products, target = np.array([[aa, ab], [ab, bb]]), np.array([ay, by])
    kept = [0] if aa > _EXPLAINED * raw_a else []
    rest = bb - ab * ab / aa if kept else bb
    if rest > max(_EXPLAINED * raw_b, 1e-14 * bb):
        kept.append(1)
    found: dict[int, tuple[float, float]] = {}
    if kept:
        inverse = np.linalg.inv(products[np.ix_(kept, kept)])
        estimate = inverse @ target[kept]
        own = sums[:, [[1, 2], [2, 3]]][:, kept][:, :, kept]
        scores = sums[:, [4, 5]][:, kept] - own @ estimate
        errors = np.sqrt(np.diag(inverse @ (scores.T @ scores) @ inverse))
        found = {k: (float(b), float(s)) for k, b, s in zip(kept, estimate, errors)}
    rows = [(term, *found.get(k, (None, None)), int(n)) for k, term in enumerate(TERMS)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, n_obs bigint")
