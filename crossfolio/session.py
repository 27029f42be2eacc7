"""Where jobs keep their tables and checkpoints.

Everything a job materialises goes below the shared folder that the session
names in ``spark.checkpoint.dir``, so a lost executor never loses a written
stage. A local session without that setting gets a fresh folder of its own;
a cluster session without it is an error, because a machine-local folder would
not be visible to other executors.
"""

from __future__ import annotations

import atexit
import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    configured = spark.conf.get(_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="crossfolio-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def tables_dir(spark: SparkSession, root: str) -> str:
    """Folder for the tables built from the inputs under ``root``."""
    root = root.rstrip("/") if re.match(r"[A-Za-z][\w+.-]*:", root) else os.path.abspath(root)
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    base = os.path.basename(root) or "root"
    return f"{work_dir(spark)}/tables/{base}-{tag}"


_stages: list[tuple[SparkSession, str]] = []


@atexit.register
def remove_stages() -> None:
    """Removes the folders that :func:`materialize` wrote in this process.

    DataFrames built on them can't be read afterwards. Folders of a session
    that was stopped stay.
    """
    while _stages:
        spark, path = _stages.pop()
        context = spark.sparkContext
        if context._jsc is not None and not context._jsc.sc().isStopped():
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` as Parquet below the checkpoint folder and reads it back.

    Used where one small intermediate table feeds several passes (the
    regression moments, the residual pass and the scoring), so that the
    survey scan and its aggregation run once and survive executor loss. One
    job writes the table; unlike an eager ``checkpoint()`` of an unpersisted
    DataFrame, the plan is not computed a second time for the write. Each
    call writes a new folder, so concurrent jobs never share one. The folders
    go when Python ends, or with :func:`remove_stages`.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/stages/{uuid.uuid4().hex}"
    _stages.append((spark, path))
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
