"""Distributed quantiles of one numeric column.

``exact_quantiles`` gives the quantiles with linear interpolation between
order statistics (position 1 + p(n - 1)) without sorting the column in one
task: a quantile sketch brackets each needed order statistic, a pass counts
the values below and inside each bracket, and both are repeated inside the
bracket until it holds few values. Only those reach the driver.

``approx_quantiles`` is the one-pass sketch alone, with exact end points.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000

# Values of one bracket that are collected at most.
FEW = 5_000


def approx_quantiles(df: DataFrame, column: str, probs: list[float], accuracy: int = 10_000) -> dict[float, float | None]:
    """Sketch quantiles: rank within n / accuracy of p n; p = 0 and 1 are the exact min and max."""
    v = F.col(column)
    row = (
        df.where(v.isNotNull())
        .agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.percentile_approx(v, list(probs), accuracy).alias("q"))
        .first()
    )
    out: dict[float, float | None] = {}
    for p, q in zip(probs, row["q"] or [None] * len(probs)):
        out[p] = row["lo"] if p <= 0 else row["hi"] if p >= 1 else q
    return out


def exact_quantiles(
    df: DataFrame, column: str, probs: list[float], accuracy: int = SKETCH_ACCURACY
) -> dict[float, float | None]:
    """Quantiles by linear interpolation between order statistics at 1 + p(n - 1)."""
    v = F.col(column)
    data = df.where(v.isNotNull()).select(v.alias("_v"))
    head = data.agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    n = int(head["n"])
    if n == 0:
        return {p: None for p in probs}
    positions = {p: p * (n - 1) for p in probs}
    ranks = sorted({r for h in positions.values() for r in (math.floor(h), math.ceil(h))})
    values = _order_statistics(data, n, head["lo"], head["hi"], ranks, accuracy)
    out = {}
    for p, h in positions.items():
        lo, hi = math.floor(h), math.ceil(h)
        out[p] = values[lo] + (h - lo) * (values[hi] - values[lo])
    return out


def _order_statistics(data: DataFrame, n: int, lo: float, hi: float, ranks: list[int], accuracy: int) -> dict[int, float]:
    """Values at 0-based ranks."""
    found = {r: lo if r == 0 else hi for r in ranks if r in (0, n - 1)}
    v = F.col("_v")
    # By rank: the bracket's ends, how many values lie below it and how many inside.
    open_ = {r: (lo, hi, 0, n) for r in ranks if r not in found}
    while wide := {r: b for r, b in open_.items() if b[3] > FEW and b[0] < b[1]}:
        sketches, counts = [], []
        for r, (start, end, below, inside) in wide.items():
            centre, margin = (r - below + 0.5) / inside, 3.0 / accuracy
            probs = [max(0.0, centre - margin), min(1.0, centre + margin)]
            sketches.append(F.percentile_approx(F.when(v.between(start, end), v), probs, accuracy))
        for left, right in data.agg(*sketches).first():
            between = (v > left) & (v < right)
            values = [F.max(F.when(v < left, v)), F.min(F.when(between, v)), F.max(F.when(between, v)), F.min(F.when(v > right, v))]
            sizes = [F.count(F.when(where, 1)) for where in (v < left, v == left, between)]
            sizes.append(F.count(F.when((v == right) & F.lit(right > left), 1)))
            counts.append(F.struct(F.lit(left), F.lit(right), *values, *sizes))
        # The rank lies below the new bracket, at one of its ends, between them or above.
        for (r, (start, end, below, inside)), row in zip(wide.items(), data.agg(*counts).first()):
            left, right, before, first, last, after, under, at_left, between, at_right = row
            parts = [(start, before, under - below), (left, left, at_left), (first, last, between), (right, right, at_right)]
            parts.append((after, end, inside - sum(size for _, _, size in parts)))
            for low, high, size in parts:
                if r < below + size:
                    open_[r] = (low, high, below, size)
                    break
                below += size
    if open_:
        found |= {r: start for r, (start, end, _, _) in open_.items() if start == end}
        narrow = {r: b for r, b in open_.items() if r not in found}
        inside = [F.array_sort(F.collect_list(F.when(v.between(b[0], b[1]), v))) for b in narrow.values()]
        if inside:
            for (r, b), values in zip(narrow.items(), data.agg(*inside).first()):
                found[r] = values[r - b[2]]
    return found
