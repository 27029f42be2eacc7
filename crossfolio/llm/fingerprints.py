"""Document fingerprints from content-defined chunks.

A text's UTF-8 bytes are cut where a rolling gear hash of the last 16 bytes
matches a mask, so the cuts move with the content and an insertion changes
only the chunks around it. The mask is strict up to the mean chunk length and
loose beyond it, which draws the lengths together (normalised chunking). The
fingerprint is the set of chunk digests, each with the bytes it covers.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from .frames import column_udf, in_key_order, rows_of

SHORTEST, MEAN, LONGEST = 16, 32, 128
_BITS = Random("gear")
_GEAR = np.array([_BITS.getrandbits(16) for _ in range(256)], dtype=np.uint16)
_STRICT, _LOOSE = np.uint16(0xFE00), np.uint16(0xE000)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end; the last end is its length."""
    size = len(data)
    if size <= SHORTEST:
        return [size] if size else []
    rolling = _GEAR[np.frombuffer(data, dtype=np.uint8)]
    # The hash of 2k bytes is that of the last k plus that of the k before, shifted.
    for k in (1, 2, 4, 8):
        later = rolling.copy()
        later[k:] += rolling[:-k] << np.uint16(k)
        rolling = later
    loose = np.flatnonzero((rolling & _LOOSE) == 0)
    strict = loose[(rolling[loose] & _STRICT) == 0].tolist()
    loose = loose.tolist()
    strict.append(size)
    loose.append(size)
    ends, start = [], 0
    while size - start > SHORTEST:
        end = strict[bisect_left(strict, start + SHORTEST)] + 1
        if end > start + MEAN:
            end = min(loose[bisect_left(loose, start + MEAN)] + 1, start + LONGEST)
        start = min(end, size)
        ends.append(start)
    if start < size:
        ends.append(size)
    return ends


def chunk_weights(text: str | None) -> dict[int, int]:
    """Bytes of ``text`` by the digest of their chunk. Null is an empty text."""
    data = (text or "").encode()
    found: dict[int, int] = {}
    start = 0
    for end in chunk_ends(data):
        digest = xxhash.xxh3_64_intdigest(data[start:end]) >> 16
        found[digest] = found.get(digest, 0) + end - start
        start = end
    return found


def containment(one: dict[int, int], other: dict[int, int]) -> float:
    """Share of the bytes of ``one`` that lie in chunks which ``other`` has too.

    Two empty texts contain each other (1); an empty one and another share
    nothing (0).
    """
    if not one or not other:
        return float(one == other)
    return sum(min(size, other[d]) for d, size in one.items() if d in other) / sum(one.values())


def written(weights: dict[int, int]) -> str:
    """A fingerprint as text: sorted ``digest:bytes`` entries in hexadecimal."""
    return " ".join([f"{d:012x}:{size:x}" for d, size in sorted(weights.items())])


def parsed(fingerprint: str) -> dict[int, int]:
    """The chunk weights that :func:`written` wrote."""
    pairs = (entry.split(":") for entry in fingerprint.split())
    return {int(d, 16): int(size, 16) for d, size in pairs}


def with_fingerprint(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with a ``fingerprint`` column (replacing one of that name).

    Equal texts have equal fingerprints; a null text has that of an empty one.
    """
    return documents.withColumn("fingerprint", column_udf(lambda t: written(chunk_weights(t)), "string")(text))


def edit_likeness(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How much of each document its fingerprint finds in an edited copy.

    The edited copy has the last half of the characters replaced by the first
    as many of the document that follows in descending key order (the first
    one follows the last). Both are fingerprinted whole. ``near_edited`` and
    ``near_next`` are the containment of the document in its edited copy and
    in its follower. Rows with equal keys follow one another in text order;
    an only document follows itself. Other columns are ignored.
    """
    source = documents.select(documents[key].cast("long").alias("doc_id"), documents[text].alias("text"))
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    ordered = in_key_order(source, "doc_id", ["doc_id", "text"], followed=True)
    return ordered.select("doc_id", "text", "home", "guest").mapInArrow(_compared, schema)


_COMPARED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    before = None
    for key, text, home, guest in rows_of(batches):
        text = text or ""
        if before and before[2] == home:
            weights = chunk_weights(text)
            out.append(_against(before, text, weights))
            before = None if guest else (key, text, home, weights)
        elif not guest:
            before = (key, text, home, chunk_weights(text))
        if len(out) >= 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], schema=_COMPARED)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], schema=_COMPARED)


def _against(document: tuple, following: str, following_weights: dict[int, int]) -> tuple:
    key, text, _, weights = document
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    edited_weights = chunk_weights(edited)
    return (
        key,
        len(text),
        hashlib.sha256(edited.encode()).hexdigest(),
        written(weights),
        written(edited_weights),
        containment(weights, edited_weights),
        containment(weights, following_weights),
    )
