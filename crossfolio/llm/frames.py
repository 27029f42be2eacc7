"""Small DataFrame helpers that the text operators share."""

from __future__ import annotations

import bisect
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from crossfolio.session import materialize

__all__ = ["column_udf", "in_key_order", "materialize", "rows_of", "sample_per_group"]

#: Rows that a Python task holds as Python objects at a time.
ROWS_AT_ONCE = 256
#: The finest share of all rows, as 1 / n, by which the bound of a range may be off.
_FINEST = 20_000


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, a few hundred in memory at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns))


def column_udf(of_value: Callable, kind: StructType | str) -> Callable[..., Column]:
    """A column function that calls ``of_value`` on each value, in Arrow batches.

    It is marked as non-deterministic only to keep Spark from running it a
    second time in a filter on its own result.
    """
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    returned = _parse_datatype_string(kind) if isinstance(kind, str) else kind
    arrow = to_arrow_type(returned)

    def run(values: pa.Array) -> pa.Array:
        parts = [
            pa.array([of_value(v) for v in values.slice(start, ROWS_AT_ONCE).to_pylist()], type=arrow)
            for start in range(0, len(values), ROWS_AT_ONCE)
        ]
        return pa.concat_arrays(parts) if parts else pa.array([], type=arrow)

    run.__annotations__ = {"values": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, returned).asNondeterministic()


def sample_per_group(df: DataFrame, key: str, group: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each group at most, chosen by a hash of ``key``.

    Groups with fewer rows stay whole; null groups are left out. The choice
    depends on the data alone, so a task that runs again picks the same rows.
    """
    df = df.where(F.col(group).isNotNull())
    shares = df.groupBy(group).agg(F.least(F.lit(1.0), F.lit(float(rows)) / F.count("*")).alias("_share"))
    chosen = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < F.col("_share") * float(1 << 30)
    return df.join(F.broadcast(shares), group).where(chosen).drop("_share")


def in_key_order(df: DataFrame, key: str, columns: list[str], followed: bool = False) -> DataFrame:
    """``columns`` of ``df`` in ranges of an integer key, one range to a partition.

    Adds ``home``, the range's number in ascending order, and ``guest``. With
    ``followed``, the row with the largest key of each range also goes, marked
    as ``guest``, to the end of the range above (that of the highest range to
    the lowest), so that in descending order every row meets its follower
    without a window over the whole table. The order of rows with equal keys
    is that of the other columns. The ranges come from approximate quantiles
    and are fixed before the rows move, so a repeated task sees the same ones. One
    task merges the sketches behind them, so their size does not grow with the
    partitions beyond a bound; ranges are then less even, never less exact.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = [i / parts for i in range(1, parts)] or [1.0]
    edges = df.agg(F.percentile_approx(key, quantiles, min(50 * parts, _FINEST))).first()[0] or []
    edges = sorted(set(edges))

    own = F.arrow_udf(_ranges_of(edges, {}), ArrayType(IntegerType()))
    guests: dict[int, int] = {}
    if followed:
        tops = df.groupBy(own(F.col(key))[0].alias("home")).agg(F.max(key).alias("top")).collect()
        tops = sorted((row["home"], row["top"]) for row in tops)
        for i, (_, top) in enumerate(tops):
            guests[top] = tops[(i + 1) % len(tops)][0]
    homes = F.arrow_udf(_ranges_of(edges, guests), ArrayType(IntegerType()))
    placed = df.select(*columns, F.posexplode(homes(F.col(key))).alias("guest", "home"))
    order = [F.col("home"), F.col("guest"), F.col(key).desc() if followed else F.col(key)]
    rest = [c for c in columns if c != key]
    return (
        placed.withColumn("guest", F.col("guest") > 0)
        .repartitionById(max(parts, 1), F.col("home"))
        .sortWithinPartitions(*order, *rest)
    )


def _ranges_of(edges: list[int], guests: dict[int, int]) -> Callable:
    def run(keys: pa.Array) -> pa.Array:
        found = ([bisect.bisect_right(edges, k)] + ([guests[k]] if k in guests else []) for k in keys.to_pylist())
        return pa.array(list(found), type=pa.list_(pa.int32()))

    run.__annotations__ = {"keys": pa.Array, "return": pa.Array}
    return run
