"""Compression of vectors to short codes, one index for each part of a vector.

Every part position has a codebook. A part's nearest entry is found by an
equal-average search: two vectors whose components differ by ``g`` in sum are at
least ``g * g / width`` apart in squared distance. So entries are tried in order
of how close their sum is to the part's, outward in both directions, until that
bound exceeds the best distance. All arithmetic is on whole numbers, exact while
components stay below 2**26.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vectors import matrix, of_one_length


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each point's nearest entry; of equals, the lowest index."""
    count, width = len(entries), points.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums = entries.sum(axis=1)[order]
    own = points.sum(axis=1)
    above = np.searchsorted(sums, own)
    below = above - 1
    best = np.full(len(points), np.iinfo(np.int64).max // width)
    index = np.full(len(points), count)
    rows = np.arange(len(points))
    while len(rows):
        low, high = below[rows], above[rows]
        gap_low = own[rows] - sums[np.maximum(low, 0)]
        gap_high = sums[np.minimum(high, count - 1)] - own[rows]
        down = (low >= 0) & ((high >= count) | (gap_low <= gap_high))
        gap = np.where(down, gap_low, gap_high)
        going = ((low >= 0) | (high < count)) & (gap * gap <= best[rows] * width)
        rows, down = rows[going], down[going]
        entry = order[np.where(down, below[rows], above[rows])]
        distance = ((points[rows] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < index[rows]))
        best[rows[better]], index[rows[better]] = distance[better], entry[better]
        below[rows[down]] -= 1
        above[rows[~down]] += 1
    return index, best


def fit_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "vector", parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks of all part positions: an array by part, entry and component.

    They start as the parts of the vectors with the smallest keys. Each round
    assigns all parts and moves every entry to the mean of its own, rounded down;
    an entry without any stays. Vectors are lists of whole numbers whose length
    is a multiple of ``parts``. There are fewer entries if there are fewer vectors.
    """
    first = [row[vector] for row in vectors.select(key, vector).orderBy(key, vector).limit(entries).collect()]
    length = len(first[0]) if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components have no {parts} equal parts")
    books = np.array(first, dtype=np.int64).reshape(len(first), parts, length // parts).swapaxes(0, 1)
    if not books.size:
        return books
    width = length // parts
    schema = "part int, entry int, n long, " + ", ".join(f"s{i} long" for i in range(width))
    sums = [F.sum("n"), *(F.sum(f"s{i}") for i in range(width))]
    for _ in range(rounds):
        assigned = vectors.select(vector).mapInArrow(_part_sums(books, vector), schema)
        books = books.copy()
        for part, entry, n, *total in assigned.groupBy("part", "entry").agg(*sums).collect():  # one row per entry
            books[part, entry] = [t // n for t in total]
    return books


def _part_sums(books: np.ndarray, vector: str) -> Callable:
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            rows = matrix(batch, vector, parts * width)
            for part in range(parts):
                points = rows[:, part * width : (part + 1) * width]
                index, _ = nearest_entries(points, books[part])
                np.add.at(sums[part], index, np.column_stack([np.ones(len(points), dtype=np.int64), points]))
        part, entry = np.nonzero(sums[:, :, 0])
        columns = [part.astype(np.int32), entry.astype(np.int32), *sums[part, entry].T]
        names = ["part", "entry", "n", *(f"s{i}" for i in range(width))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return run


def with_codes(vectors: DataFrame, books: np.ndarray, vector: str = "vector") -> DataFrame:
    """Adds ``code``, two hex digits for each part's entry, and ``error``, the squared distance to what it stands for.

    The vector itself is left out.
    """
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch, vector, parts * width)
            code = np.zeros((len(rows), parts), dtype=np.uint8)
            error = np.zeros(len(rows), dtype=np.int64)
            for part in range(parts):
                code[:, part], distance = nearest_entries(rows[:, part * width : (part + 1) * width], books[part])
                error += distance
            written = batch.drop_columns([vector])
            written = written.append_column("code", pa.array([c.tobytes().hex() for c in code]))
            yield written.append_column("error", pa.array(error))

    kept = vectors.drop(vector)
    return vectors.mapInArrow(run, kept.schema.add("code", "string").add("error", "long"))


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "vector", parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Fits codebooks to all ``vectors`` and encodes them.

    Returns the rows without their vector but with ``code`` and ``error``, and the
    codebooks. Null vectors are left out, and those of another length than the
    first key's. Rows with equal keys are vectors of their own. Without any vector there is no row.
    """
    vectors, _ = of_one_length(vectors.where(F.col(vector).isNotNull()), key, vector)
    books = fit_codebooks(vectors, key, vector, parts, entries, rounds)
    return with_codes(vectors, books, vector), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components, written with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
