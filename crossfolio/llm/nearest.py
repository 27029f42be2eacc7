"""Exact top-k search by inner product.

Queries are dealt into tiles and candidates into shards. A task multiplies one
tile with one shard and keeps each query's best of that shard; the short lists
are then merged some at a time, as a tree, until one is left for each query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries in a tile, candidates in a shard, and lists merged at a time.
TILE, SHARD, FAN_IN = 4096, 4096, 16


def top_k(queries: DataFrame, candidates: DataFrame, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the k best.

    Vectors are arrays of whole numbers. The score is the inner product, ties
    go to the smaller key, and a candidate with the query's own key is left
    out. Vectors that are null or hold a null take no part, and only vectors
    of the same length are compared. If a query's key repeats, the largest of
    its vectors asks; repeated candidates count each time.
    """
    whole = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    sides = [df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector")).where(whole) for df in (queries, candidates)]
    asked, given = sides[0].groupBy("id").agg(F.max("vector").alias("vector")), sides[1]
    tiles, shards = (max(1, -(-side.count() // size)) for side, size in ((asked, TILE), (given, SHARD)))

    place = lambda parts: F.pmod(F.xxhash64("id", F.lit("place")), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asked = asked.select("id", "vector", F.size("vector").alias("size"), place(tiles).cast("int").alias("tile"), every(shards).alias("shard"))
    given = given.select("id", "vector", F.size("vector").alias("size"), place(shards).cast("int").alias("shard"), every(tiles).alias("tile"))
    cell = ["size", "tile", "shard"]
    best = asked.groupBy(*cell).cogroup(given.groupBy(*cell)).applyInArrow(_multiplied(k), "query_id long, shard int, vec_id long, score long")

    while True:
        shards = -(-shards // FAN_IN)
        order = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        best = best.withColumn("shard", F.floor(F.col("shard") / FAN_IN).cast("int")).withColumn("rank", F.row_number().over(order))
        best = best.where(F.col("rank") <= k)
        if shards == 1:
            return best.select("query_id", "rank", "vec_id", "score")


def best_of(asked: np.ndarray, own: np.ndarray, given: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query positions, candidate keys and scores of each query's k best.

    ``asked`` and ``given`` hold vectors as rows, ``own`` and ``ids`` their keys.
    """
    order = np.argsort(ids, kind="stable")
    given, ids = given[order], ids[order]
    largest = float(np.abs(asked).max(initial=0)) * float(np.abs(given).max(initial=0)) * max(1, asked.shape[1])
    # Products of floating-point matrices are fast, and exact up to 2**53.
    kind = np.float64 if largest < 2**53 else np.int64
    least = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
    right = given.T.astype(kind)
    found = []
    for start in range(0, len(asked), 512):
        scores = asked[start : start + 512].astype(kind) @ right
        for i, row in enumerate(scores, start):
            first, last = np.searchsorted(ids, own[i], "left"), np.searchsorted(ids, own[i], "right")
            row[first:last] = least
            left = min(k, len(ids) - (last - first))
            if left:
                at = np.flatnonzero(row >= np.partition(row, len(row) - left)[len(row) - left])
                at = at[(at < first) | (at >= last)]
                at = at[np.argsort(-row[at], kind="stable")[:left]]
                found.append((np.full(left, i), ids[at], row[at].astype(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else tuple(np.zeros(0, dtype=np.int64) for _ in range(3))


def _multiplied(k: int) -> Callable:
    schema = pa.schema([("query_id", pa.int64()), ("shard", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(cell: tuple, asked: pa.Table, given: pa.Table) -> pa.Table:
        if not len(asked) or not len(given):
            return schema.empty_table()
        size, _, shard = (v.as_py() for v in cell)
        sides = []
        for side in (asked, given):
            flat = side["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            sides += [flat.reshape(len(side), size), side["id"].to_numpy()]
        at, ids, scores = best_of(*sides, k)
        columns = [sides[1][at.astype(np.int64)], np.full(len(at), shard, dtype=np.int32), ids, scores]
        return pa.table([pa.array(c) for c in columns], schema=schema)

    return run
