"""Whitening, vector codes and text likelihood against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from crossfolio.llm import lattice, queries, vector_codes, whitening
from crossfolio.llm.tokens import vocabulary_file

ODD = f"{os.environ['TEST_DATA_DIR']}/odd"


def kept_vectors(spark, scale, more=0):
    rows = spark.read.parquet(f"{ODD}/embeddings.parquet").collect()
    whole = {}
    for r in rows:
        x = r.embedding
        if x is not None and all(c is not None and math.isfinite(c) for c in x):
            whole.setdefault(r.vec_id, []).append(([math.floor(c * scale) + more for c in x], r.label))
    return [(key, *own) for key in sorted(whole) for own in sorted(whole[key], key=lambda pair: pair[0])]


def test_whitened_vectors_equal_a_dense_solution(spark):
    kept = kept_vectors(spark, 64, 1_000_000)
    distinct = np.array(sorted({tuple(x) for _, x, _ in kept}))
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (distinct * n - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    found = queries.whitened_vectors(spark, ODD).collect()
    assert len(found) == 16 * len(kept)
    by_row = {}
    for r in found:
        by_row.setdefault((r.vec_id, r.deviation), {}).setdefault(r.component, []).append(r)
    signs = {}
    for key, x, _ in kept:
        apart = [n * a - int(b) for a, b in zip(x, sums)]
        own = by_row[key, sum(a * a for a in apart)]
        for k in range(1, 17):
            r = own[k][0]
            expected = np.array(apart) / n @ vectors[:, -k] / math.sqrt(values[-k])
            sign = signs.setdefault(k, 1 if r.whitened * expected > 0 else -1)
            assert r.whitened == pytest.approx(sign * expected, abs=1e-8)
            assert (r.n, r.explained) == (n, pytest.approx(values[-k] / values.sum(), rel=1e-9))
            assert 0 <= r.identity_error < 1e-9


@pytest.mark.parametrize("rows", [np.eye(7), np.zeros((3, 4)), np.ones((9, 4)), np.diag(np.ones(20), 1)[:20, :20] + np.eye(20)])
def test_axes_are_orthogonal_when_variances_are_equal_or_zero(rows):
    squares, axes = whitening.principal_axes(whitening.triangle_of(rows))
    assert np.allclose(axes.T @ axes, np.eye(rows.shape[1]), atol=1e-12)
    assert np.allclose(rows.T @ rows @ axes, axes * squares, atol=1e-12)


def test_whitening_leaves_out_components_without_variance(spark):
    schema = "vec_id long, vector array<long>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [4, 5]), (2, [4, 5])], schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [0, 0]), (2, [2, 2]), (2, [2, 2]), (3, None), (4, [1])], schema)).collect()
    assert sorted((r.vec_id, r.component, r.deviation, round(abs(r.whitened), 9)) for r in line) == [(1, 1, 8, 1), (2, 1, 8, 1), (2, 1, 8, 1)]


def plain_codes(kept, parts=8, entries=16, rounds=6):
    x = np.array([v for _, v, _ in kept]).reshape(len(kept), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    nearest = lambda: ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(rounds):
        index = nearest().argmin(axis=2)
        for part, entry in itertools.product(range(parts), range(books.shape[1])):
            own = x[index[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(axis=0) // len(own)
    distance = nearest()
    return distance.argmin(axis=2), distance.min(axis=2).sum(axis=1), books


def test_vector_codes_equal_a_full_search(spark):
    kept = kept_vectors(spark, 4096)
    index, errors, books = plain_codes(kept)
    by_label = Counter()
    for (_, _, label), error in zip(kept, errors):
        by_label[label] += int(error)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    expected = [(key, "".join(f"{i:02x}" for i in code), int(error), by_label[label], digest) for (key, _, label), code, error in zip(kept, index, errors)]
    assert sorted(map(tuple, queries.vector_codes(spark, ODD).collect())) == sorted(expected)


def test_nearest_entry_takes_the_lowest_of_equals():
    rng = np.random.default_rng(3)
    points, entries = rng.integers(-3, 4, (500, 3)), rng.integers(-3, 4, (16, 3))
    entries[9] = entries[2]
    index, distance = vector_codes.nearest_entries(points, entries)
    all_distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (index == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


def test_codes_of_few_or_no_vectors(spark):
    schema = "vec_id long, vector array<long>, code_book string"
    assert vector_codes.compress(spark.createDataFrame([], schema), parts=2)[0].count() == 0
    rows = [(1, [0, 0], "a"), (1, [0, 0], "b"), (2, [9, -9], None), (3, None, "c")]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, schema), parts=2)
    assert sorted(map(tuple, coded.select("vec_id", "code", "error").collect())) == [(1, "0000", 0), (1, "0000", 0), (2, "0202", 0)]
    assert books.tolist() == [[[0], [0], [9]], [[0], [0], [-9]]]


def test_word_probability_sums_all_segmentations():
    names = ["▁", "▁a", "a", "b", "ab", "ba", "▁ab"]
    weights = np.arange(1.0, 9.0)[:, None]
    pieces = lattice.Pieces(names, lattice.log_shares(weights))
    p = dict(zip([*names, "byte"], (weights[:, 0] / 36).tolist()))

    def plain(text):
        if not text:
            return 1.0
        found = sum(p[n] * plain(text[len(n) :]) for n in names if text.startswith(n))
        return found + (0 if text[0] in names else (p["byte"] / 256) ** len(text[0].encode()) * plain(text[1:]))

    words = ["", "abba", "é", "aéb", "ab" * 9, "b"]
    assert np.exp(pieces.log_probs(words)[:, 0]) == pytest.approx([plain("▁" + w) for w in words])


# Made-up texts: two small vocabularies of invented words.
TEXTS = [(i, f"{a}ing {a}ed The {b}", "x" if i % 2 else "y") for i, (a, b) in enumerate(itertools.product(["Wal", "jump", "talk", "look"], repeat=2))]


def scores(spark, rows, learned="true"):
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("kept apart"))
    return {r.doc_id: r for r in lattice.text_log_probs(df, F.expr(learned), vocabulary_file("piece_bpe_32k.model")).collect()}


def test_text_scores_and_counts(spark):
    odd = [(100, None, None), (101, "", "x"), (102, "THE\tthe\x0b\n the", None), (103, "qqqq zzzzz looking", "x"), (104, "a" * 3000 + "\xa0é", "z")]
    found = scores(spark, TEXTS + odd, "doc_id < 100")
    counts = Counter(w for _, text, _ in TEXTS for w in [*text.encode().lower().split(), b""])
    total = sum(counts.values())
    for key, text, _ in TEXTS + odd:
        words = [*(text or "").encode().lower().split(), b""]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        r = found[key]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert found[101].score == found[100].score > found[102].score > found[103].score > found[104].score
    assert len(scores(spark, [])) == 0
    assert scores(spark, TEXTS[:2], "false")[0].base_score == 0


def test_held_out_documents_are_likelier_than_by_single_words(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    found = [r for r in queries.text_likelihoods(spark, root).collect() if r.held_out]
    assert {crc32(str(r.doc_id).encode()) % 10 for r in found} == {0}
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
