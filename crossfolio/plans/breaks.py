"""Breaks in the survey's series: shifts of level and changes of growth.

A series is what one country reports about another for one indicator and pair
of sectors. Its log values are cut into segments with a straight line each. The
cuts are the best of all possible ones, found by dynamic programming over the
years for many series at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfolio.functions.numeric import parse_number
from crossfolio.operators.reshape import period_columns, unpivot_periods
from crossfolio.session import materialize

SERIES_KEYS = ["country_code", "counterpart_country_code", "indicator", "sector", "counterpart_sector"]
#: What a cut must save in squared residuals, and the values that a segment has at least.
PENALTY, SHORTEST = 0.25, 3


def series_values(survey: DataFrame) -> DataFrame:
    """One row per series: its keys and, per year column, the mean of its distinct positive values.

    A series of one or two survey rows has no values but the least and largest of each
    year, so one pass over the survey gives their means. Only series with more rows and
    different values are read again for their distinct values. When there are none, adaptive
    execution skips that second reading.
    """
    years = period_columns(survey, "x")
    parsed = survey.where(F.col("attribute") == "Value").select(
        "country_code",
        "counterpart_country_code",
        F.col("indicator_code").alias("indicator"),
        F.col("sector_code").alias("sector"),
        F.col("counterpart_sector_code").alias("counterpart_sector"),
        *[parse_number(c).alias(c) for c in years],
    )
    rows = parsed.select(*SERIES_KEYS, *[F.when(F.col(c) > 0, F.col(c)).alias(c) for c in years])
    ends = [end(c).alias(f"{name}_{c}") for c in years for name, end in (("min", F.min), ("max", F.max))]
    differ = {c: F.col(f"min_{c}") < F.col(f"max_{c}") for c in years}
    middle = [F.when(differ[c], (F.col(f"min_{c}") + F.col(f"max_{c}")) / 2).otherwise(F.col(f"min_{c}")).alias(c) for c in years]
    more = (F.col("n_rows") > 2) & F.coalesce(*[F.when(d, True) for d in differ.values()], F.lit(False))
    series = materialize(rows.groupBy(*SERIES_KEYS).agg(F.count("*").alias("n_rows"), *ends).select(*SERIES_KEYS, *middle, more.alias("more")))
    # Written on its own, so that Spark knows its size when it plans the join.
    several = materialize(series.where("more").select(*[F.col(k).alias(f"_{k}") for k in SERIES_KEYS]))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in SERIES_KEYS]
    distinct = unpivot_periods(rows.join(several, same, "left_semi"), SERIES_KEYS, "x", "year", "value").where("value is not null").distinct()
    means = distinct.groupBy(*SERIES_KEYS, "year").agg(F.avg("value").alias("mean"))
    wide = materialize(means.groupBy(*SERIES_KEYS).agg(*[F.max(F.when(F.col("year") == int(c[1:]), F.col("mean"))).alias(c) for c in years]))
    return series.where("not more").drop("more").unionByName(wide)


class _Lines:
    """Least-squares lines through any stretch of several series of equal length."""

    def __init__(self, years: np.ndarray, logs: np.ndarray):
        x, y = years - years.mean(axis=1, keepdims=True), logs - logs.mean(axis=1, keepdims=True)
        total = lambda v: np.pad(np.cumsum(v, axis=1), ((0, 0), (1, 0)))
        self.centre, self.level = years.mean(axis=1), logs.mean(axis=1)
        self.sums = [total(v) for v in (x, y, x * x, x * y, y * y)]

    def fit(self, begin, end, rows=slice(None)) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Squared residuals, slope (NaN for one value) and the means of years and logs of values ``begin`` to ``end``."""
        n = end - begin
        at = np.arange(len(self.centre))[rows]
        sx, sy, sxx, sxy, syy = (s[at, end] - s[at, begin] for s in self.sums)
        spread, both = sxx - sx * sx / n, sxy - sx * sy / n
        slope = np.divide(both, spread, out=np.full(len(spread), np.nan), where=(n > 1) & (spread > 0))
        residual = np.maximum(syy - sy * sy / n - np.nan_to_num(slope) * both, 0.0)
        return residual, slope, self.centre[rows] + sx / n, self.level[rows] + sy / n


def best_cuts(lines: _Lines, count: int, size: int) -> np.ndarray:
    """Where the segment that ends before each value of the best cutting begins: series by place."""
    cost = np.full((count, size + 1), np.inf)
    cost[:, 0] = -PENALTY
    begins = np.zeros((count, size + 1), dtype=np.int64)
    for end in range(SHORTEST, size + 1):
        for begin in [0, *range(SHORTEST, end - SHORTEST + 1)]:
            total = cost[:, begin] + PENALTY + lines.fit(begin, end)[0]
            better = total < cost[:, end]
            cost[better, end], begins[better, end] = total[better], begin
    return begins


def segments_of(years: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of series of equal length: series, segment, first and last year, size, growth, shift."""
    count, size = years.shape
    lines = _Lines(years.astype(float), logs)
    begins = best_cuts(lines, count, size)
    found, rows, end = [], np.arange(count), np.full(count, size)
    while len(rows):  # from the last segment of each series back to its first
        begin = begins[rows, end]
        _, slope, mean_x, mean_y = lines.fit(begin, end, rows)
        first, last = years[rows, begin], years[rows, end - 1]
        found.append(np.stack([rows, begin, first, last, end - begin, slope, mean_y + np.nan_to_num(slope) * (first - mean_x), mean_x, mean_y]))
        rows, end = rows[begin > 0], begin[begin > 0]
    series, begin, first, last, n, slope, start, mean_x, mean_y = np.concatenate(found, axis=1)
    order = np.lexsort((begin, series))
    series, first, last, n, slope, start, mean_x, mean_y = (a[order] for a in (series, first, last, n, slope, start, mean_x, mean_y))
    new = np.diff(series, prepend=-1) != 0
    places = np.arange(len(series))
    segment = places - np.maximum.accumulate(np.where(new, places, 0)) + 1
    continued = np.roll(mean_y, 1) + np.roll(slope, 1) * (first - np.roll(mean_x, 1))
    return series.astype(int), segment, first, last, n, slope, np.where(new, np.nan, start - continued)


def survey_series_breaks(series: DataFrame) -> DataFrame:
    """One row per segment of every series of :func:`series_values`.

    ``growth`` is the segment's slope, NULL for a single value, and ``shift`` how far its
    line starts from the previous one's continuation, NULL for the first segment.
    A series without positive values has no row.
    """
    names = period_columns(series, "x")
    all_years = np.array([int(c[1:]) for c in names])
    order = np.argsort(all_years)
    kinds = {"segment": pa.int32(), "first_year": pa.int32(), "last_year": pa.int32(), "n_values": pa.int64(), "growth": pa.float64(), "shift": pa.float64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([batch.column(names[i]).to_numpy(zero_copy_only=False).astype(float) for i in order], axis=1)
            there = ~np.isnan(values)
            sizes = there.sum(axis=1)
            for size in np.unique(sizes[sizes > 0]):
                rows = np.flatnonzero(sizes == size)
                own = there[rows]
                years = np.broadcast_to(all_years[order], own.shape)[own].reshape(-1, size)
                which, *columns = segments_of(years, np.log(values[rows][own]).reshape(-1, size))
                keys = batch.select(SERIES_KEYS).take(pa.array(rows[which]))
                found = [pa.array(c, from_pandas=True).cast(k) for c, k in zip(columns, kinds.values())]
                yield pa.RecordBatch.from_arrays([*keys.columns, *found], names=[*SERIES_KEYS, *kinds])

    schema = ", ".join(f"{k} string" for k in SERIES_KEYS)
    return series.mapInArrow(run, f"{schema}, segment int, first_year int, last_year int, n_values bigint, growth double, shift double")
