"""Toxicity from confirmed toxic examples and unlabelled text.

A linear classifier over the words that a text contains is trained with the
non-negative positive-unlabelled risk. Unlabelled text holds toxic documents
too, in a share called the class prior. So the risk of calling a clean text
toxic is estimated on unlabelled text, minus the part that the toxic ones in
it make up; whenever that difference falls below zero the model has begun to
fit the sample by heart, and the step goes the other way.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import column_udf, rows_of, sample_per_group

_WORDS = re.compile(r"[^\W\d_]+")
_BINS = 1 << 20
#: A word gets a weight if its share of the toxic and of the unlabelled sample
#: differ by so many standard errors; the rest is chance.
LEAST_DIFFERENCE = 6.0


def word_bins(text: str | None) -> np.ndarray:
    """The numbers of the distinct words in a text, in any case."""
    words = set(_WORDS.findall((text or "").lower()))
    return np.fromiter((crc32(w.encode()) % _BINS for w in words), dtype=np.int32, count=len(words))


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 200) -> np.ndarray:
    """Weights by word number, with the intercept at the end.

    Minimises ``prior * E+[loss(f)] + max(0, E[loss(-f)] - prior * E+[loss(-f)])``
    with the logistic loss, by Adam on all samples.
    """
    texts = toxic + unlabelled
    bins = np.concatenate(texts) if texts else np.zeros(0, dtype=np.int32)
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    known, columns = np.unique(bins, return_inverse=True)
    positive, count = len(toxic), len(texts)
    of_toxic = np.bincount(columns[rows < positive], minlength=len(known)) / positive
    of_others = np.bincount(columns[rows >= positive], minlength=len(known)) / (count - positive)
    pooled = (of_toxic * positive + of_others * (count - positive) + 1) / (count + 2)
    error = np.sqrt(pooled * (1 - pooled) * (1 / positive + 1 / (count - positive)))
    telling = np.abs(of_toxic - of_others) >= LEAST_DIFFERENCE * error
    kept = telling[columns]
    rows, columns, known = rows[kept], (np.cumsum(telling) - 1)[columns[kept]], known[telling]

    weights = np.zeros(len(known) + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        scores = np.bincount(rows, weights[columns], minlength=count) + weights[-1]
        toxicity = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
        losses = np.logaddexp(0, scores)
        clean_risk = losses[positive:].mean() - prior * losses[:positive].mean()
        slopes = np.empty(count)
        slopes[:positive] = -prior * toxicity[:positive] / positive
        slopes[positive:] = toxicity[positive:] / (count - positive)
        if clean_risk < 0:
            slopes = -slopes
        else:
            slopes[:positive] -= prior * (1 - toxicity[:positive]) / positive
        gradient = np.append(np.bincount(columns, slopes[rows], minlength=len(known)), slopes.sum())
        gradient[:-1] += 1e-4 * weights[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    full = np.zeros(_BINS + 1, dtype=np.float32)
    full[known], full[-1] = weights[:-1], weights[-1]
    return full


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", toxic: int = 4000, unlabelled: int = 16000
) -> np.ndarray:
    """Trains on about ``toxic`` confirmed and ``unlabelled`` other documents.

    ``labels`` gives the confirmed ones (label 1) and, by their share among
    its rows, the class prior. The unlabelled text is a sample of
    ``documents``; with ``unlabelled`` at their number all are used, and the driver
    then holds the word numbers of every text. Without a toxic example every text
    scores 0.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("kind"))
    total, positive = known.agg(F.count("*"), F.count(F.when(F.col("kind") == 1, 1))).first()
    confirmed = sample_per_group(known.where("kind = 1").dropDuplicates([key]), key, "kind", toxic).select(key)
    texts = documents.select(key, text)
    examples = texts.join(F.broadcast(confirmed), key).select(F.lit(1).alias("kind"), text)
    others = sample_per_group(texts.withColumn("kind", F.lit(0)), key, "kind", unlabelled).select("kind", text)
    rows = examples.union(others).mapInArrow(_binned, "kind int, bins binary").collect()
    # Copies of a text would lend its words a weight that they don't have.
    sets = {kind: sorted({bytes(r.bins) for r in rows if r.kind == kind}) for kind in (1, 0)}
    if not sets[1]:
        return np.append(np.zeros(_BINS, dtype=np.float32), np.float32(-30))
    found = {kind: [np.frombuffer(b, dtype=np.int32) for b in bins] for kind, bins in sets.items()}
    return train(found[1], found[0], positive / total)


def _binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds, bins = [], []
        for kind, text in rows_of(iter([batch])):
            kinds.append(kind)
            bins.append(np.sort(word_bins(text)).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(bins, pa.binary())], names=["kind", "bins"])


def scorer(weights: np.ndarray) -> Callable[[str | None], float]:
    """The probability that a text is toxic; null counts as an empty text."""
    return lambda text: float(1 / (1 + np.exp(-min(30.0, max(-30.0, float(weights[word_bins(text)].sum() + weights[-1]))))))


def toxicity_of(text: Column | str, weights: np.ndarray) -> Column:
    """The score of a text column, from 0 to 1 for toxic."""
    return column_udf(scorer(weights), "double")(text)


def with_toxicity(documents: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, from 0 to 1 for toxic, replacing a column so named.

    Repeated rows each get their score, and an empty table stays empty.
    """
    return documents.withColumn("score", toxicity_of(text, weights))
