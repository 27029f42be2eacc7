"""Near-duplicate documents by the Hamming distance of their SimHash values.

Every document gets a 64-bit fingerprint of its word shingles. Fingerprints
at most ``max_bits`` apart are linked, and a class is what links connect. The
search works on distinct fingerprints and is exact:

* A fingerprint is cut into segments. If two fingerprints differ in few bits,
  they differ in fewer still in one of the segments, so each one looks up the
  small Hamming ball around each of its segments in a table of all segments,
  and the candidates' whole distance is verified.
* A segment value that very many fingerprints share (a family of edited
  copies) would give all pairs of them. Those fingerprints, and the ones that
  look such a value up, meet at whole fingerprints instead: two lie within
  d bits of each other exactly if a third value lies within d/2 bits of both
  (rounded up for one, down for the other), and only a few can share one.

Tables that grow with the documents meet in merge joins. Spark takes an exploded
table for as small as what it was made of, and would broadcast it through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected
from .frames import column_udf, materialize

#: A segment value shared by more fingerprints than this is searched by whole fingerprints.
CROWDED = 64


def simhash(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's shingles, as a signed integer.

    Letters A-Z count as a-z, words are what ASCII white space separates, and
    repeated shingles count each time. A text of fewer words is one shingle;
    one without words, or null, has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    set_bits = np.packbits(counts * 2 > len(hashes))
    return int(set_bits.view(">i8")[0])


def near_duplicate_classes(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest key that links reach, its own included.

    Documents without words have fingerprint zero and are linked like any
    other. Repeated keys give repeated rows. Other columns are ignored.
    """
    hashed = materialize(
        documents.select(
            F.col(key).cast("long").alias("doc_id"),
            column_udf(lambda t: simhash(t, words), "long")(text).alias("fp"),
        )
    )
    distinct = materialize(hashed.groupBy("fp").agg(F.min("doc_id").alias("first")))
    classes = connected(near_fingerprints(distinct.select("fp"), max_bits))
    # Classes are named by a fingerprint; their documents' smallest key names them anew.
    of_class = distinct.join(classes.hint("merge"), distinct.fp == classes.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("class")
    )
    named = of_class.groupBy("class").agg(F.min("first").alias("component_id")).hint("rebalance")
    moved = materialize(
        of_class.join(named.hint("merge"), "class").select(F.col("fp").alias("own"), "component_id")
    )
    return hashed.join(moved.hint("merge"), hashed.fp == moved.own).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_fingerprints(distinct: DataFrame, max_bits: int, segments: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fp`` within ``max_bits``.

    Links between fingerprints without a crowded segment are all there; the
    others are reduced to as many as connect the same classes.
    """
    width = 64 // segments
    masks = [((1 << width) - 1) << (width * i) for i in range(segments)]
    table = _spread(distinct, [(mask, 0) for mask in masks])
    balls = [_ball([b for b in range(64) if mask >> b & 1], max_bits // segments) for mask in masks]
    probes = _spread(distinct, [(mask, flip) for mask, ball in zip(masks, balls) for flip in ball])

    crowds = materialize(table.groupBy("mask", "at").count().where(F.col("count") > CROWDED).select("mask", "at"))
    calm = table.join(crowds, ["mask", "at"], "left_anti").withColumnRenamed("fp", "b")
    found = (
        probes.withColumnRenamed("fp", "a")
        .join(calm.hint("merge"), ["mask", "at"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
    )
    return found.union(_meeting(probes.join(crowds, ["mask", "at"], "left_semi").select("fp").distinct(), max_bits))


def _meeting(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect the same classes as all links within ``max_bits``.

    Fingerprints meet at the values near them. For an even distance both reach
    half of it, so all that meet are linked to the smallest; for an odd one,
    the side that reaches further is linked to each that it meets.
    """
    everything = (1 << 64) - 1
    near = _spread(distinct, [(everything, flip) for flip in _ball(range(64), max_bits // 2)]).select("fp", "at")
    if max_bits % 2 == 0:
        met = near.groupBy("at").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
        return met.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).where("a != b").distinct()
    far = _spread(distinct, [(everything, flip) for flip in _ball(range(64), max_bits // 2 + 1)]).select("fp", "at")
    met = far.withColumnRenamed("fp", "a").join(near.withColumnRenamed("fp", "b").hint("merge"), "at")
    return met.where("a != b").select("a", "b").distinct()


def _spread(distinct: DataFrame, patterns: list[tuple[int, int]]) -> DataFrame:
    """``fp`` with the value ``at`` that each (mask, flipped bits) makes of it."""
    literal = F.array(*[F.struct(F.lit(_signed(m)).alias("mask"), F.lit(_signed(x)).alias("flip")) for m, x in patterns])
    each = distinct.select("fp", F.explode(literal).alias("p"))
    return each.select("fp", "p.mask", F.col("fp").bitwiseXOR(F.col("p.flip")).bitwiseAND(F.col("p.mask")).alias("at"))


def _ball(bits: Iterable[int], radius: int) -> list[int]:
    """All patterns of at most ``radius`` of the given bits."""
    return [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(bits, r)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value
