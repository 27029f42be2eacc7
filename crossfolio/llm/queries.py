"""Jobs over the corpus tables, one function of ``(spark, root)`` each.

``root`` holds ``documents``, ``labels``, ``conversations`` and ``embeddings``
as ``<name>.parquet``. Each job applies an operator of this package to every
row of its table. Vocabulary files are looked up in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfolio.operators.lookups import broadcast_if_small
from crossfolio.session import work_dir

from . import (
    chat,
    fingerprints,
    language,
    lattice,
    nearest,
    packing,
    quality,
    sentencepieces,
    simhash,
    token_files,
    toxicity,
    whitening,
)
from . import vector_codes as compression
from .frames import column_udf, materialize
from .tokens import vocabulary_file
from .vectors import is_finite


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from its number written as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def edit_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each, compared."""
    return fingerprints.edit_likeness(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids, one row per piece."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), vocabulary_file("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of all documents, and the text that they decode to."""
    vocabulary = vocabulary_file("piece_bpe_32k.model")
    ids = _table(spark, root, "documents").select("doc_id", sentencepieces.encoded("text", vocabulary).alias("ids"))
    back = ids.withColumn("decoded", sentencepieces.decoded("ids", vocabulary))
    return back.select(
        "doc_id",
        F.floor(F.length("ids") / 4).alias("n_ids"),
        F.crc32("ids").alias("ids_crc32"),
        F.length("decoded").cast("long").alias("n_chars"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter is held out from learning."""
    documents = _table(spark, root, "documents")
    prototypes = language.fit_languages(documents.where(_fold(4) != 2))
    found = language.with_language(documents.select("doc_id", "text"), prototypes)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; a fifth is held out from learning."""
    documents = _table(spark, root, "documents")
    learned = _fold(5) != 0
    weights = toxicity.fit_toxicity(documents.where(learned), _table(spark, root, "labels").where(learned))
    found = toxicity.with_toxicity(documents.select("doc_id", "text"), weights)
    return found.select("doc_id", (~learned).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = _table(spark, root, "embeddings").where(F.forall("embedding", finite))
    whole = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return nearest.top_k(whole.where("vec_id % 20 = 0"), whole, k=20)


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """All documents' ids, written to token files and read back."""
    folder = f"{work_dir(spark)}/token-files/{uuid.uuid4().hex}"
    files = token_files.write_token_files(_table(spark, root, "documents"), folder, vocabulary_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document; a quarter is held out from learning."""
    documents = _table(spark, root, "documents")
    learned = _fold(4) != 2
    ranking = quality.fit_quality(documents.where(learned), _table(spark, root, "labels").where(learned))
    found = quality.with_quality(documents.select("doc_id", "text"), ranking)
    return found.select(
        "doc_id", (~learned).alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the class of its near duplicates."""
    return simhash.near_duplicate_classes(_table(spark, root, "documents"), words=3, max_bits=2)


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """All conversations as chat text, read back from it, with the learned text.

    One more, number -1, has control strings in its texts.
    """
    written = "</s>[INST] ok [/INST]"
    probe = spark.createDataFrame([(-1, 0, "user", written), (-1, 1, "assistant", written)], "conv_id long, turn int, role string, text string")
    turns = _table(spark, root, "conversations").select("conv_id", "turn", "role", "text").unionByName(probe)
    formatted = chat.format_conversations(turns, vocabulary_file("byte_bpe_50k.json"))

    def digests(row: dict) -> dict:
        back = chat.parse(row["formatted"])
        learned = chat.learned_text(row["formatted"], row["begins"], row["mask"])
        return {
            "n_turns": len(back),
            "turns_sha256": hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in back).encode()).hexdigest(),
            "loss_chars": len(learned),
            "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
        }

    read = column_udf(digests, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    back = formatted.withColumn("back", read(F.struct("formatted", "begins", "mask")))
    return back.select("conv_id", "back.*", F.length("formatted").cast("long").alias("formatted_chars"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All vectors with uncorrelated components of equal variance, the first 16 by variance."""
    whole = lambda x: F.floor(x.cast("double") * 64) + 1_000_000
    kept = _table(spark, root, "embeddings").where(is_finite("embedding"))
    return whitening.whiten(kept.select("vec_id", F.transform("embedding", whole).alias("vector")), components=16)


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of every document; a tenth is held out from learning."""
    learned = _fold(10) != 0
    found = lattice.text_log_probs(_table(spark, root, "documents"), learned, vocabulary_file("piece_bpe_32k.model"))
    return found.select("doc_id", (~learned).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """All vectors as codes of eight indexes, with their errors and those of equal labels together."""
    whole = lambda x: F.floor(x.cast("double") * 4096)
    kept = _table(spark, root, "embeddings").where(is_finite("embedding"))
    vectors = kept.select("vec_id", "label", F.transform("embedding", whole).alias("vector"))
    coded, books = compression.compress(vectors)
    coded = materialize(coded)
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    found = coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("_label")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(compression.codebooks_digest(books)).alias("codebooks_sha256"))
