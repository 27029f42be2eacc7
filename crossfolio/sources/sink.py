"""Built tables: Parquet, one folder per version.

Each write makes a new version inside the table's folder and readers take the
newest complete one. So a rerun replaces a table, a stop part way leaves the
old one whole, and frames that were returned earlier can still be read. Old
versions stay until whoever owns the folder removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as the newest version at ``path`` and returns it read back, columns in order."""
    version = f"{path.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return df.sparkSession.read.parquet(version).select(*df.columns)


def read_built(spark: SparkSession, path: str) -> DataFrame:
    """Reads the newest complete version of a table written by :func:`write_table`."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = store.listStatus(folder) if store.exists(folder) else []
    versions = sorted((entry.getPath().toString() for entry in entries), reverse=True)
    for version in versions:
        if store.exists(hadoop.Path(f"{version}/_SUCCESS")):
            return spark.read.parquet(version)
    raise FileNotFoundError(f"no complete table at {path}")
