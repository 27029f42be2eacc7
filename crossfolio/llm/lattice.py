"""Probability of texts under a subword vocabulary, over all segmentations.

A word can be put together from the pieces of an existing vocabulary in many
ways. Every way is a path through the word's lattice and weighs as much as the
product of its pieces' probabilities. The forward recursion, in log space, sums
the paths to each character from those to earlier ones, so that it gives the
word's probability without listing the ways.

A piece at the start of a word has a mark for the space before it, which also
ends the word before. The paths of all possible words therefore weigh 1
together, and those of a text multiply word by word.

Vocabulary files of merges hold the merges' ranks in place of probabilities.
Ranks follow frequency, so they give the first weights. Expected counts of the
pieces over the corpus' distinct words then replace them
(:func:`fit_pieces`). A word seen before has one more path, the word as a
whole, by its count (:func:`text_log_probs`).
"""

from __future__ import annotations

import copy
import functools
import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import materialize, rows_of

_SPACE = "▁"
#: Places of a lattice that a task holds at a time.
_CELLS = 400_000
#: Values of the group column with weights of their own.
CLASSES = 16
#: The share that words of other classes have in what a class leaves to words it doesn't know.
OTHERS = 0.3
#: Taken off each word's count and given to the words not seen.
DISCOUNT = 0.75
#: A word with at least this share of all tokens goes to every task; no more than its inverse can.
FREQUENT = 1e-6
_WORDS_AT_ONCE = 300_000


class Pieces:
    """The pieces of a vocabulary as a tree of characters, with log probabilities.

    The last score is that of a byte, for characters which are no piece.
    """

    def __init__(self, pieces: list[str], scores: np.ndarray):
        self.scores = scores
        self.longest = max(map(len, pieces), default=1)
        edges: dict[tuple[int, int], int] = {}
        ends = [-1]
        for number, piece in enumerate(pieces):
            state = 0
            for char in map(ord, piece):
                if (state, char) not in edges:
                    edges[state, char] = len(ends)
                    ends.append(-1)
                state = edges[state, char]
            ends[state] = number
        keys = np.array([(state << 21) + char for state, char in edges] or [-1], dtype=np.int64)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._next = np.array(list(edges.values()) or [0], dtype=np.int64)[order]
        self._ends = np.array(ends, dtype=np.int64)

    def with_scores(self, scores: np.ndarray) -> Pieces:
        """The same pieces with other log probabilities: a row per piece and one for bytes, a column per class."""
        other = copy.copy(self)
        other.scores = scores
        return other

    def arcs(self, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Pieces found in words, by place: where they begin, their length, rows, pieces, weights.

        Words are given longest first. The weight is the number of bytes for a
        character that is no piece, else 1.
        """
        for begin in range(int(lengths[0])):
            rows = np.arange(np.searchsorted(-lengths, -begin))
            state = np.zeros(len(rows), dtype=np.int64)
            for size in range(1, self.longest + 1):
                inside = lengths[rows] >= begin + size
                rows, state = rows[inside], state[inside]
                if not len(rows):
                    break
                char = chars[starts[rows] + begin + size - 1]
                keys = (state << 21) + char
                at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
                known = self._keys[at] == keys
                piece = np.where(known, self._ends[self._next[at]], -1)
                if size == 1:
                    lone = piece < 0
                    if lone.any():
                        c = char[lone]
                        wide = 1 + (c > 0x7F) + (c > 0x7FF) + (c > 0xFFFF)
                        yield begin, 1, rows[lone], np.full(len(c), len(self.scores) - 1), wide.astype(float)
                hit = piece >= 0
                if hit.any():
                    yield begin, size, rows[hit], piece[hit], 1.0
                rows, state = rows[known], self._next[at[known]]

    def log_probs(self, words: list[str], expected: np.ndarray | None = None, counted: np.ndarray | None = None) -> np.ndarray:
        """Natural log of each word's probability over all ways to segment it, for each class of scores.

        Adds the pieces' expected numbers of uses to ``expected``, for the words
        that are ``counted`` in a class.
        """
        found = np.zeros((len(words), self.scores.shape[1]))
        # The mark in a text is no mark of a word's start.
        marked = [_SPACE + w.replace(_SPACE, "_") for w in words]
        lengths = np.fromiter(map(len, marked), dtype=np.int64, count=len(words))
        order = np.argsort(-lengths, kind="stable")
        at = 0
        while at < len(order):
            some = order[at : at + max(1, _CELLS // int(lengths[order[at]] + 1))]
            uses = None if counted is None else counted[some]
            found[some] = self._forward([marked[i] for i in some], lengths[some], expected, uses)
            at += len(some)
        return found

    def _forward(self, words: list[str], lengths: np.ndarray, expected: np.ndarray | None, counted: np.ndarray | None) -> np.ndarray:
        chars = np.frombuffer("".join(words).encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        last = (lengths, np.arange(len(words)))
        before = np.full((lengths[0] + 1, len(words), self.scores.shape[1]), -np.inf)
        before[0] = 0.0
        used = []
        for begin, size, rows, piece, weight in self.arcs(chars, starts, lengths):
            score = self.scores[piece] * weight
            before[begin + size, rows] = np.logaddexp(before[begin + size, rows], before[begin, rows] + score)
            if expected is not None:
                used.append((begin, size, rows, piece, weight, score))
        whole = before[last]
        if expected is not None:
            after = np.full(before.shape, -np.inf)
            after[last] = 0.0
            for begin, size, rows, piece, weight, score in reversed(used):
                rest = score + after[begin + size, rows]
                after[begin, rows] = np.logaddexp(after[begin, rows], rest)
                share = np.exp(before[begin, rows] + rest - whole[rows]) * weight * counted[rows]
                for k in range(expected.shape[1]):
                    expected[:, k] += np.bincount(piece, share[:, k], len(expected))
        return whole


@functools.cache
def vocabulary_pieces(path: str) -> Pieces:
    """The pieces of a SentencePiece file that lie inside words, with their first log probabilities."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ranks = {}
    for i in range(len(model)):
        piece = model.id_to_piece(i)
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or _SPACE in piece[1:]):
            ranks[piece] = -model.get_score(i)
    weights = [1.0 / (10.0 + r) for r in ranks.values()] + [0.001]
    return Pieces(list(ranks), log_shares(np.array(weights)[:, None]))


def log_shares(weights: np.ndarray) -> np.ndarray:
    """Log probabilities in proportion to ``weights``, by column; the last is shared by all 256 bytes."""
    scores = np.log(weights / weights.sum(axis=0))
    scores[-1] -= math.log(256)
    return scores


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, and an empty one for its end."""
    return [*(text or b"").lower().split(), b""]


def text_log_probs(
    documents: DataFrame,
    learned: Column,
    vocabulary: str,
    key: str = "doc_id",
    text: str = "text",
    group: str = "lang",
) -> DataFrame:
    """Log10 probability of every text, by a model of the ``learned`` ones.

    Texts are words, parted by ASCII white space, and an end. Each value of
    ``group`` has weights of its own, for pieces and for whole words; beyond the
    ``CLASSES`` most frequent values, and without one, texts share a class. A
    text's probability is the mean of the classes', weighted by their numbers of
    texts, so its own ``group`` is not looked at. In a class, a word has its
    discounted count; what that leaves goes to words that other classes
    know, by count, and for the most part to the lattice.

    One row per row of ``documents``, repeated ones too: ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens that occur in the learned texts), ``train_tokens``,
    ``base_score`` (single words by their counts plus 0.1) and ``score``. A null
    text is an empty one. With nothing to learn from, the vocabulary's own
    weights are used.

    The counts of all words are in one table. Only words of at least ``FREQUENT``
    of all tokens go to every task; the others meet their scores in a join.
    """
    spark = documents.sparkSession
    source = documents.withColumn("_learned", F.coalesce(learned, F.lit(False)))
    top = source.where("_learned").groupBy(F.col(group).alias("value")).count().withColumn("named", F.col("value").isNotNull())
    total = top.agg(F.sum("count")).first()[0] or 0
    top = top.where("named").orderBy(F.desc("count"), "value").limit(CLASSES).collect()
    texts = [row["count"] for row in top]
    rest = len(texts)
    if total > sum(texts) or not texts:
        texts.append(total - sum(texts))
    classes = F.lit(rest)
    for i, row in enumerate(top):
        classes = F.when(F.col(group) == F.lit(row["value"]), i).otherwise(classes)
    source = source.select(
        F.col(key).cast("long").alias("key"),
        F.col(text).cast("binary").alias("text"),
        F.when(F.col("_learned"), classes).otherwise(-1).cast("int").alias("class"),
    )

    size = len(texts)
    counts = [f"c{k}" for k in range(size)]
    counted = source.select("class", "text").mapInArrow(_count_words, "class int, word binary, n long")
    words = materialize(
        counted.groupBy("word").agg(
            *[F.coalesce(F.sum(F.when(F.col("class") == k, F.col("n"))), F.lit(0)).alias(c) for k, c in enumerate(counts)],
            F.sum("n").alias("uses"),
        )
    )
    learned_count = sum((F.col(c) for c in counts), F.lit(0))
    row = words.agg(
        *[F.sum(c) for c in counts],
        *[F.count_if(F.col(c) > 0) for c in counts],
        F.count_if(learned_count > 0),
        F.sum("uses"),
    ).first()
    known = Known(
        tokens=np.array([x or 0 for x in row[:size]], dtype=float), words=np.array(row[size : 2 * size], dtype=float), distinct=row[2 * size]
    )

    pieces = fit_pieces(words.where("length(word) > 0").select("word", *counts), vocabulary, size)
    scored = materialize(
        words.select("word", "uses", *counts).mapInArrow(
            _word_scores(vocabulary, pieces, known), "word binary, uses long, known boolean, base double, scores array<float>"
        )
    )
    frequent = scored.where(F.col("uses") >= F.lit(FREQUENT * (row[2 * size + 1] or 0))).collect()
    places = {bytes(r.word): i for i, r in enumerate(frequent)}
    # The last row is for words that are not in the table.
    table = np.array([(r.known, r.base, *r.scores) for r in frequent] + [(0.0,) * (size + 2)])
    parts = source.select("key", "text").mapInArrow(
        _text_parts(spark.sparkContext.broadcast((places, table))), "row long, key long, word binary, tokens long, part array<double>"
    )
    joined = parts.join(scored.drop("uses"), "word", "left")
    columns = [F.col("known").cast("double"), F.col("base"), *[F.get("scores", F.lit(k)) for k in range(size)]]
    total_of = lambda i: F.sum(F.coalesce(F.get("part", F.lit(i)), columns[i]))
    sums = joined.groupBy("row").agg(
        F.max("key").alias("doc_id"),
        F.sum("tokens").alias("n_tokens"),
        total_of(0).cast("long").alias("n_known"),
        total_of(1).alias("base_score"),
        *[total_of(k + 2).alias(f"s{k}") for k in range(size)],
    )
    ways = [F.col(f"s{k}") + F.lit(math.log(max(n, 1) / max(total, 1))) for k, n in enumerate(texts)]
    best = F.greatest(*ways) if size > 1 else ways[0]
    score = (best + F.ln(sum((F.exp(w - best) for w in ways), F.lit(0.0)))) / math.log(10)
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(int(known.tokens.sum())).cast("long").alias("train_tokens"), "base_score", score.alias("score")
    )


class Known(NamedTuple):
    """Sizes of the learned texts: tokens and distinct words of each class, distinct words of all."""

    tokens: np.ndarray
    words: np.ndarray
    distinct: int


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts by class; a few hundred thousand are held at a time."""

    def counts() -> pa.RecordBatch:
        rows = [(k, word, n) for k, words in held.items() for word, n in words.items()]
        kinds = (pa.int32(), pa.binary(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["class", "word", "n"])

    held: dict[int, Counter] = {}
    for k, text in rows_of(batches):
        held.setdefault(k, Counter()).update(words_of(text))
        if sum(map(len, held.values())) >= _WORDS_AT_ONCE:
            yield counts()
            held = {}
    if held:
        yield counts()


def fit_pieces(words: DataFrame, vocabulary: str, size: int, rounds: int = 2) -> np.ndarray:
    """Log probabilities of the pieces in each class, from the distinct words with a count there.

    Each round sums the pieces' expected uses over all ways to segment the words.
    """
    scores = np.repeat(vocabulary_pieces(vocabulary).scores, size, axis=1)
    for _ in range(rounds):
        sums = words.mapInArrow(_expected_uses(vocabulary, scores), "piece int, " + ", ".join(f"e{k} double" for k in range(size)))
        uses = np.full(scores.shape, 0.01)
        for row in sums.groupBy("piece").agg(*[F.sum(f"e{k}") for k in range(size)]).collect():  # one row per piece
            uses[row[0]] += row[1:]
        scores = log_shares(uses)
    return scores


def _counts_of(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return np.stack([batch.column(f"c{k}").to_numpy() for k in range(size)], axis=1)


def _texts_of(batch: pa.RecordBatch) -> list[str]:
    return [w.decode("utf-8", "replace") for w in batch.column("word").to_pylist()]


def _expected_uses(vocabulary: str, scores: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary_pieces(vocabulary).with_scores(scores)
        expected = np.zeros(scores.shape)
        for batch in batches:
            pieces.log_probs(_texts_of(batch), expected, _counts_of(batch, scores.shape[1]) > 0)
        found = np.flatnonzero(expected.any(axis=1))
        columns = [pa.array(found.astype(np.int32)), *(pa.array(c) for c in expected[found].T)]
        yield pa.RecordBatch.from_arrays(columns, names=["piece", *(f"e{k}" for k in range(scores.shape[1]))])

    return run


def _word_scores(vocabulary: str, scores: np.ndarray, known: Known) -> Callable:
    """Scores every distinct word once, for each class."""
    all_tokens, size = known.tokens.sum(), len(known.tokens)
    elsewhere = max(all_tokens - DISCOUNT * known.distinct, 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary_pieces(vocabulary).with_scores(scores)
        for batch in batches:
            counts = _counts_of(batch, size)
            total = counts.sum(axis=1)
            spelled = pieces.log_probs(_texts_of(batch))
            left = np.where(known.tokens > 0, DISCOUNT * known.words / np.maximum(known.tokens, 1), 1.0)
            others = np.maximum(total - DISCOUNT, 0) / elsewhere
            counted = np.maximum(counts - DISCOUNT, 0) / np.maximum(known.tokens, 1) + OTHERS * left * others[:, None]
            with np.errstate(divide="ignore"):
                found = np.logaddexp(np.log(counted), np.log((1 - OTHERS) * left) + spelled)
            base = np.log10((total + 0.1) / (all_tokens + 0.1 * (known.distinct + 1)))
            columns = [batch.column("word"), batch.column("uses"), pa.array(total > 0), pa.array(base)]
            columns.append(pa.array(list(found.astype(np.float32)), pa.list_(pa.float32())))
            yield pa.RecordBatch.from_arrays(columns, names=["word", "uses", "known", "base", "scores"])

    return run


_PARTS = {"row": pa.int64(), "key": pa.int64(), "word": pa.binary(), "tokens": pa.int64(), "part": pa.list_(pa.float64())}


def _text_parts(head: Broadcast) -> Callable:
    """Sums each text's frequent words; the others follow in rows of their own."""

    def batch(**columns) -> pa.RecordBatch:
        size = len(columns["row"])
        arrays = [pa.array(columns[c], t) if c in columns else pa.nulls(size, t) for c, t in _PARTS.items()]
        return pa.RecordBatch.from_arrays(arrays, names=list(_PARTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, table = head.value
        texts, rows, rare = [], [], []

        def written() -> Iterator[pa.RecordBatch]:
            # A text's own row takes part in the join under a name that no word has.
            number, key, tokens, part = zip(*texts)
            yield batch(row=number, key=key, word=[b" %d" % n for n in number], tokens=tokens, part=part)
            yield batch(row=np.concatenate(rows), word=rare)

        first = TaskContext.get().partitionId() << 40
        for number, (key, text) in enumerate(rows_of(batches), first):
            words = words_of(text)
            at = np.fromiter(map(places.get, words, repeat(-1)), dtype=np.int64, count=len(words))
            others = np.flatnonzero(at < 0)
            texts.append((number, key, len(words), table[at].sum(axis=0)))
            rows.append(np.full(len(others), number))
            rare += [words[i] for i in others.tolist()]
            if len(rare) >= 50_000 or len(texts) >= 10_000:
                yield from written()
                texts, rows, rare = [], [], []
        if texts:
            yield from written()

    return run
