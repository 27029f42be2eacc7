"""Document quality by pairwise ranking.

A Bradley-Terry model gives each document a strength, linear in measures of
its text, so that the chance of one being preferred to another is the logistic
function of the difference. It is trained on all pairs of a good and a bad
labelled document. A pair counts only by the difference of its strengths, so each
document meets the counts of the other kind's strengths in narrow bins, and the
work grows with the documents, not with the pairs. The threshold between good and
bad is a quantile of the learned strengths: as many of the labelled documents lie
below it as are labelled bad.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import column_udf, materialize

#: The score at the threshold between good and bad documents.
THRESHOLD = 0.7

_COUNTED = {
    "upper": re.compile(r"[A-ZÀ-ÖØ-Þ]{2,}"),
    "mark": re.compile(r"[^\w\s.,]+"),
    "number": re.compile(r"\d+"),
}


#: Words share so many numbers, by a hash.
_WORD_BINS = 256
#: Bins of strengths to one unit, rows that a task weighs at a time, and tasks that add up the others' sums.
_FINENESS, _ROWS, _MERGERS = 8, 2048, 4
#: What a squared weight costs, halved.
_RIDGE = 1e-4


def measures(text: str | None) -> np.ndarray:
    """Measures of a text's shape and wording; a null text counts as an empty one.

    The wording is the share of each word number among the distinct words.
    """
    text = text or ""
    words = text.split()
    lines = text.split("\n")
    n = max(1, len(words))
    different = set(words)
    distinct = len(different)
    numbers = np.fromiter((crc32(w.encode("utf-8", "replace")) % _WORD_BINS for w in different), dtype=np.int64, count=distinct)
    wording = np.bincount(numbers, minlength=_WORD_BINS) / max(1, distinct)
    runs = [len(p.findall(text)) / n for p in _COUNTED.values()]
    repeats = sum(map(str.__eq__, words, words[1:])) / n
    pairs = len(set(zip(words, words[1:]))) / max(1, n - 1)
    twice = 1 - len(set(lines)) / len(lines)
    shares = [min(1.0, x) for x in (*runs, repeats, 1 - pairs if n > 1 else 0.0, twice, text.count("|") / n)]
    # The square roots tell a text with a little of something from one with none.
    shape = [*shares, *np.sqrt(shares), distinct / n, np.log1p(n) / 10, min(1.0, len(text) / n / 20), float(not words)]
    return np.concatenate([shape, wording])


class Ranking(NamedTuple):
    """Weights of the measures, and the strength at the threshold."""

    weights: np.ndarray
    threshold: float

    def score(self, text: str | None) -> float:
        """From 0 to 1; ``THRESHOLD`` lies between good and bad."""
        strength = float(measures(text) @ self.weights) - self.threshold + np.log(THRESHOLD / (1 - THRESHOLD))
        return float(1 / (1 + np.exp(-min(30.0, max(-30.0, strength)))))


def train(examples: DataFrame, steps: int = 20) -> np.ndarray:
    """Weights that rank good documents above bad ones, from all pairs of the two.

    ``examples`` has ``kind`` (1 good, 0 bad) and ``measures`` as packed floats.
    Takes Newton's steps on the mean logistic loss of the pairs.
    """
    weights = np.zeros(len(measures("")))
    size = len(weights)
    for _ in range(steps):
        strength = _strength(weights)("measures")
        binned = examples.select("kind", strength.alias("s")).groupBy("kind", F.floor(F.col("s") * _FINENESS).alias("bin"))
        found = sorted(binned.agg(F.count("*").alias("n"), F.avg("s").alias("mean")).collect())  # one row per bin
        bins = [np.array([r[1:] for r in found if r.kind == kind], dtype=float) for kind in (0, 1)]
        shares = [b[:, 1] / b[:, 1].sum() for b in bins]
        lost = _logistic(bins[0][:, 2][:, None] - bins[1][:, 2])  # bad by good
        curve = lost * (1 - lost)
        parts = examples.mapInArrow(_pair_sums(weights, bins, [curve @ shares[1], shares[0] @ curve]), "sums binary")
        merged = parts.repartition(_MERGERS).mapInArrow(_added, "sums binary").collect()
        sums = np.sum([np.frombuffer(r.sums) for r in merged], axis=0).reshape(-1, size)
        slope, squares, bad, good = np.split(sums, np.cumsum([1, size, len(bins[0])]))
        both = bad.T @ curve @ good
        change = np.linalg.solve(squares - both - both.T + _RIDGE * np.eye(size), slope[0] + _RIDGE * weights)
        weights = weights - change
        if np.abs(change).max() < 1e-4:
            break
    return weights


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _packed(text: str | None) -> bytes:
    return measures(text).astype(np.float32).tobytes()


def _strength(weights: np.ndarray) -> Callable[..., Column]:
    return column_udf(lambda packed: float(np.frombuffer(packed, dtype=np.float32) @ weights), "double")


def _pair_sums(weights: np.ndarray, bins: list[np.ndarray], curves: list[np.ndarray]) -> Callable:
    """Adds up a task's part in the slope and curvature of the pairs' mean loss.

    The rows of the sum are the slope, the weighted squares of the measures, and
    the measures by bin of the bad and of the good documents.
    """
    size, begins = len(weights), [1 + len(weights), 1 + len(weights) + len(bins[0])]
    counts = [b[:, 1].sum() for b in bins]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((begins[1] + len(bins[1]), size))
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                kinds = part.column("kind").to_numpy()
                packed = np.frombuffer(b"".join(part.column("measures").to_pylist()), dtype=np.float32).reshape(-1, size)
                for kind, sign in ((0, 1), (1, -1)):
                    x = packed[kinds == kind].astype(float)
                    strengths, others = x @ weights, bins[1 - kind]
                    lost = _logistic(sign * (strengths[:, None] - others[:, 2])) @ (others[:, 1] / counts[1 - kind])
                    sums[0] += sign * (lost @ x) / counts[kind]
                    # Sums in another order may put a strength on the other side of a bin's edge.
                    at = np.clip(np.searchsorted(bins[kind][:, 0], np.floor(strengths * _FINENESS)), 0, len(bins[kind]) - 1)
                    sums[1 : 1 + size] += (x * curves[kind][at][:, None]).T @ x / counts[kind]
                    np.add.at(sums, begins[kind] + at, x / counts[kind])
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], names=["sums"])

    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for sums in batch.column("sums"):
            part = np.frombuffer(sums.as_py())
            total = part.copy() if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])


def gap_after(values: DataFrame, rank: int) -> float:
    """The middle between the ``rank``-th smallest ``s``, counted from 1, and the next one."""
    s, left = F.col("s"), rank
    low, high = values.agg(F.min(s), F.max(s)).first()
    while low < high:
        place = F.floor((s - low) / (high - low) * 1000)
        bins = values.where(s.between(low, high)).groupBy(place.alias("place")).agg(F.count("*"), F.min(s), F.max(s))
        for _, n, low, high in sorted(bins.collect()):  # at most 1001 rows
            if left <= n:
                break
            left -= n
    reached, following = values.agg(F.count(F.when(s <= low, 1)), F.min(F.when(s > low, s))).first()
    return low if reached > rank or following is None else (low + following) / 2


def fit_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> Ranking:
    """Learns from all documents with a label (1 good, 0 bad).

    Without both kinds every document is as good as the next, above the threshold.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.min(F.col(label).cast("int")).alias("kind"))
    measured = documents.select(key, column_udf(_packed, "binary")(text).alias("measures"))
    examples = materialize(measured.join(known.hint("merge"), key).select("kind", "measures"))
    total, good = examples.agg(F.count("*"), F.coalesce(F.sum("kind"), F.lit(0))).first()
    if good in (0, total):
        return Ranking(np.zeros(len(measures(""))), 0.0)
    weights = train(examples)
    strengths = materialize(examples.select(_strength(weights)("measures").alias("s")))
    return Ranking(weights, gap_after(strengths, total - good))


def with_quality(documents: DataFrame, ranking: Ranking, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, from 0 to 1 for good, replacing a column so named.

    Repeated rows each get their score, and an empty table stays empty.
    """
    return documents.withColumn("score", column_udf(ranking.score, "double")(text))
