"""Choosing the vectors that an operator can work on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def of_one_length(vectors: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """The vectors as long as that of the smallest key, and this length (0 if there are none)."""
    first = vectors.select(key, F.size(vector).alias("length")).orderBy(key, "length").first()
    length = first["length"] if first else 0
    return vectors.where(F.size(vector) == length), length


def matrix(batch: pa.RecordBatch, column: str, length: int) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
