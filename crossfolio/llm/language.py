"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. The three letters of a
trigram are told apart by rotating their vectors by two, one and no places;
the product of the three binds them to the trigram's vector. The sum over all
trigrams of a text bundles them to its profile, and a language's prototype is
the sum of its documents' profiles. Unrelated vectors are nearly orthogonal,
so a document is nearest by cosine to the language that shares its trigrams.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import column_udf, rows_of, sample_per_group

DIMENSIONS = 512
#: Letters are told apart by their code point's remainder; others share number 0.
_LETTERS = 4093


@functools.cache
def _symbols() -> np.ndarray:
    """The number of each code point's letter, lower and upper case alike."""
    numbers = np.zeros(sys.maxunicode + 1, dtype=np.int64)
    for point in range(sys.maxunicode + 1):
        letter = chr(point)
        if letter.isalpha():
            numbers[point] = ord(letter.lower()[0]) % _LETTERS + 1
    return numbers


@functools.cache
def _vectors() -> list[np.ndarray]:
    """Letter vectors, rotated for the first, second and third place."""
    base = np.random.default_rng(0).integers(0, 2, (_LETTERS + 1, DIMENSIONS), dtype=np.int8) * np.int8(2) - np.int8(1)
    return [np.roll(base, places, axis=1) for places in (2, 1, 0)]


def profile(text: str | None) -> np.ndarray | None:
    """The bundled trigrams of a text at unit length; None if it has no letter."""
    points = np.frombuffer((text or "").encode("utf-32-le"), dtype="<u4")
    letters = _symbols()[points]
    if not letters.any():
        return None
    # Whatever lies between words counts as one space; one stands at each end.
    letters = np.concatenate(([0], letters, [0]))
    letters = letters[np.concatenate(([True], (letters[1:] != 0) | (letters[:-1] != 0)))]
    base = _LETTERS + 1
    trigrams, counts = np.unique((letters[:-2] * base + letters[1:-1]) * base + letters[2:], return_counts=True)
    first, second, third = _vectors()
    total = np.zeros(DIMENSIONS, dtype=np.float32)
    for start in range(0, len(trigrams), 8192):
        some = trigrams[start : start + 8192]
        bound = first[some // (base * base)] * second[some // base % base] * third[some % base]
        total += counts[start : start + 8192].astype(np.float32) @ bound.astype(np.float32)
    return total / max(float(np.linalg.norm(total)), 1e-9)


def fit_languages(documents: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", rows: int = 3000) -> dict[str, np.ndarray]:
    """One prototype per language, from about ``rows`` documents of each.

    Documents without a language or a letter teach nothing.
    """
    sample = sample_per_group(documents.select(key, text, lang), key, lang, rows)
    sums = sample.select(lang, text).repartition(8).mapInArrow(_bundled, "lang string, profile array<float>")
    prototypes: dict[str, np.ndarray] = {}
    for row in sums.collect():  # one row per language and task
        prototypes[row.lang] = prototypes.get(row.lang, 0) + np.array(row.profile, dtype=np.float32)
    return {name: total / np.linalg.norm(total) for name, total in sorted(prototypes.items())}


def _bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for lang, text in rows_of(batches):
        own = profile(text)
        if own is not None:
            sums[lang] = sums.get(lang, 0) + own
    columns = [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float32()))]
    yield pa.RecordBatch.from_arrays(columns, names=["lang", "profile"])


def language_of(text: Column | str, prototypes: dict[str, np.ndarray]) -> Column:
    """The language of a text column and its score, as a structure of ``lang`` and ``score``.

    The language is that of the nearest prototype, the first in name order if
    several are equally near, and the score its cosine (0 at least). A text
    that is null or has no letter gets ``und`` and 0; so does every text where
    no language was learned.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], dtype=np.float32).reshape(len(names), DIMENSIONS)

    def nearest(value: str | None) -> dict:
        own = profile(value) if names else None
        if own is None:
            return {"lang": "und", "score": 0.0}
        cosines = matrix @ own
        best = int(cosines.argmax())
        return {"lang": names[best], "score": min(1.0, max(0.0, float(cosines[best])))}

    return column_udf(nearest, "lang string, score double")(text)


def with_language(documents: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` by :func:`language_of`, replacing columns so named.

    Repeated rows each get their result, and an empty table stays empty.
    """
    name = "_found"
    while name in documents.columns:
        name += "_"
    found = documents.withColumn(name, language_of(text, prototypes))
    return found.withColumns({"lang_pred": F.col(name)["lang"], "score": F.col(name)["score"]}).drop(name)
