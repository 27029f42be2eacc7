"""Blocs of countries that hold each other's securities more than their size suggests.

Two countries are tied by what they hold in each other, in both directions. A
year's blocs are the grouping with the highest modularity that moving single
countries and merging blocs can reach: the share of all holdings that lies inside
blocs, less the share that would if every country spread its total over all others
in proportion to theirs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Gains in modularity below this are rounding.
_GAIN = 1e-12


def modularity_terms(weights: np.ndarray, resolution: float = 1.0) -> np.ndarray:
    """What each pair of countries adds to modularity if both are in one bloc."""
    strength = weights.sum(axis=1)
    total = strength.sum()
    return weights / total - resolution * np.outer(strength, strength) / total**2


def grouped(terms: np.ndarray) -> np.ndarray:
    """The bloc number of each country, for the terms of :func:`modularity_terms`.

    At the end no move of one country and no merger of two blocs adds to modularity.
    Of equally good moves the one to the lowest number is made, so that the same
    holdings always give the same blocs.
    """
    countries = len(terms)
    between = np.round(terms, 15)
    np.fill_diagonal(between, 0.0)
    bloc = np.arange(countries)
    changed = True
    while changed:
        changed = False
        for country, own in enumerate(between):
            pull = np.bincount(bloc, own, countries)  # a number without countries is a new bloc
            best = pull.argmax()
            if pull[best] > pull[bloc[country]] + _GAIN:
                bloc[country] = best
                changed = True
        if not changed:
            inside = np.eye(countries)[bloc]
            merger = np.triu(inside.T @ between @ inside, 1)
            kept, joined = np.unravel_index(merger.argmax(), merger.shape)
            if merger[kept, joined] > _GAIN:
                bloc[bloc == joined] = kept
                changed = True
    return bloc


def holdings_blocs(pairs: DataFrame, resolution: float = 1.0) -> DataFrame:
    """The bloc of every country and year, one row each.

    ``pairs`` has ``investor``, ``issuer``, ``year`` and ``holding``. Sums of 0 or less and
    what a country holds in itself count as none; a country without other holdings has
    no row. ``bloc`` is the code of the member with the most holdings, ``holdings`` what
    the country holds in others and they in it, ``inside_share`` the part of that within
    the bloc, and ``modularity`` that of the whole year. A higher ``resolution`` gives
    smaller blocs. A year is grouped in one task: it has at most a row per pair of countries.
    """

    def group(rows: pd.DataFrame) -> pd.DataFrame:
        names = np.array(sorted(set(rows["one"]) | set(rows["other"])))
        at = {name: i for i, name in enumerate(names)}
        weights = np.zeros((len(names), len(names)))
        weights[rows["one"].map(at), rows["other"].map(at)] = rows["tie"]
        weights += weights.T
        terms = modularity_terms(weights, resolution)
        bloc = grouped(terms)
        together = bloc[:, None] == bloc
        strength = weights.sum(axis=1)
        leader = np.where(together, strength, -1.0).argmax(axis=1)
        return pd.DataFrame(
            {
                "country": names,
                "year": rows["year"].iloc[0],
                "bloc": names[leader],
                "bloc_size": together.sum(axis=1),
                "holdings": strength,
                "inside_share": (weights * together).sum(axis=1) / strength,
                "modularity": terms[together].sum(),
            }
        )

    ties = (
        pairs.where("holding > 0 and investor != issuer")
        .groupBy(F.least("investor", "issuer").alias("one"), F.greatest("investor", "issuer").alias("other"), "year")
        .agg(F.sum("holding").alias("tie"))
    )
    schema = "country string, year int, bloc string, bloc_size int, holdings double, inside_share double, modularity double"
    return ties.groupBy("year").applyInPandas(group, schema)
