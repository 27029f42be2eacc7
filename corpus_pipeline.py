"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. The filtering
stages return the rows that they keep as they are, with any columns beside
``doc_id``, ``text`` and ``lang``; an empty table passes through. A null text is an
empty one: it has no language, so the first stage drops it. ``root`` also holds
``labels``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfolio.llm import language, packing, simhash, toxicity
from crossfolio.llm.tokens import vocabulary_file
from crossfolio.session import materialize, work_dir


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents in no learned language: without a letter, or like none."""
    found = language.language_of("text", language.fit_languages(docs))
    return docs.where(found["score"] > 0)


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents more likely toxic than not."""
    weights = toxicity.fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(toxicity.toxicity_of("text", weights) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest number of each class of near copies.

    Of rows that share that number, one stays for each text.
    """
    classes = simhash.near_duplicate_classes(docs, words=3, max_bits=2)
    first = classes.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = materialize(first.groupBy("doc_id").agg(F.count("*").alias("rows")))
    # Any share of the numbers may be repeated, so none are broadcast; both joins read one shuffle of the documents.
    single, repeated = (kept.where(rows).hint("merge") for rows in ("rows = 1", "rows > 1"))
    one, several = (docs.join(k, docs["doc_id"].eqNullSafe(k["doc_id"]), "left_semi") for k in (single, repeated))
    return one.unionByName(several.dropDuplicates(["doc_id", "text"]))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the remaining documents into sequences of 2048 ids."""
    return packing.pack_documents(docs, vocabulary_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language ID", identify_language),
    ("toxicity", remove_toxic),
    ("SimHash near-dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{work_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
