"""Debt held through tax havens, traced to its final issuers.

What an investor holds in a haven is passed on to the countries that the haven
holds, in proportion, and from haven to haven without limit. Only the havens'
own holdings take part in that: they give, for each year, the shares in which a
unit put into a haven ends at each country. All other holdings meet these shares
in a join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfolio.operators.lookups import broadcast_if_small


def final_shares(passed: np.ndarray) -> np.ndarray:
    """Where a unit put into each haven ends: havens by countries, the havens first.

    ``passed`` holds what each haven holds in each country, in the same order. A
    haven from which no chain leads to another country keeps all that reaches it.
    """
    havens = len(passed)
    linked = passed > 0
    open_ = linked[:, havens:].any(axis=1)
    while True:  # one more link of the chains each time
        further = open_ | (linked[:, :havens] & open_).any(axis=1)
        if (further == open_).all():
            break
        open_ = further
    final = np.zeros(passed.shape)
    kept = np.flatnonzero(~open_)
    final[kept, kept] = 1.0
    through = np.flatnonzero(open_)
    if len(through):
        share = passed[through] / passed[through].sum(axis=1, keepdims=True)
        ends = np.ones(passed.shape[1], dtype=bool)
        ends[through] = False
        found = np.linalg.solve(np.eye(len(through)) - share[:, through], share[:, ends])
        reached = linked[through]
        for _ in through:  # rounding must not invent an issuer that no chain reaches
            reached = reached | (reached[:, through].astype(int) @ reached > 0)
        final[np.ix_(through, ends)] = np.where(reached[:, ends], found, 0.0)
    return final


def haven_look_through(pairs: DataFrame, havens: DataFrame) -> DataFrame:
    """Direct and final holdings of all investors that are no havens, per issuer and year.

    ``pairs`` has ``investor``, ``issuer``, ``year`` and ``holding``; sums of 0 or less
    count as none. ``havens`` lists ISO3 codes. A year's holdings of all havens are
    solved in one task: they have at most havens times countries rows.
    """
    havens = broadcast_if_small(havens.select(F.col("iso3").alias("haven")).distinct())
    marked = (
        pairs.where("holding > 0")
        .join(havens, F.col("investor") == F.col("haven"), "left")
        .withColumnRenamed("haven", "_from")
        .join(havens, F.col("issuer") == F.col("haven"), "left")
        .withColumnRenamed("haven", "_in")
    )

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        inside = sorted(set(rows["investor"]) | set(rows["_in"].dropna()))
        names = inside + sorted(set(rows["issuer"]) - set(inside))
        at = {name: i for i, name in enumerate(names)}
        passed = np.zeros((len(inside), len(names)))
        np.add.at(passed, (rows["investor"].map(at), rows["issuer"].map(at)), rows["holding"])
        final = final_shares(passed)
        haven, end = np.nonzero(final)
        columns = {"haven": np.array(inside)[haven], "year": rows["year"].iloc[0], "final": np.array(names)[end]}
        return pd.DataFrame(columns | {"share": final[haven, end]})

    shares = marked.where("_from is not null").groupBy("year").applyInPandas(solve, "haven string, year int, final string, share double")
    held = marked.where("_from is null").select("investor", "issuer", "year", "holding", "_in")
    traced = held.join(shares, (F.col("_in") == F.col("haven")) & (held["year"] == shares["year"]), "left").select(
        "investor",
        # A haven that holds nothing in the year keeps what it gets.
        F.coalesce("final", "issuer").alias("issuer"),
        held["year"],
        F.lit(0.0).alias("direct_holding"),
        (F.col("holding") * F.coalesce("share", F.lit(1.0))).alias("final_holding"),
    )
    direct = held.select("investor", "issuer", "year", F.col("holding").alias("direct_holding"), F.lit(0.0).alias("final_holding"))
    return (
        direct.unionByName(traced)
        .groupBy("investor", "issuer", "year")
        .agg(F.sum("direct_holding").alias("direct_holding"), F.sum("final_holding").alias("final_holding"))
    )
