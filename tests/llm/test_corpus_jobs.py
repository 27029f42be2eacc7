"""The jobs over the corpus tables: every row, the columns' forms, folds and held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from crossfolio.llm import queries as Q
from crossfolio.llm import simhash
from crossfolio.llm.tokens import vocabulary_file

ODD, SMALL = (f"{os.environ['TEST_DATA_DIR']}/{name}" for name in ("odd", "sf0.01"))


def table(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet").collect()


def library_ids(rows, vocabulary, end):
    tokenizer = Tokenizer.from_file(vocabulary_file(vocabulary))
    return {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, end] for r in rows}


def checksum(ids):
    return crc32(np.array(ids, dtype="<u4").tobytes())


def test_token_files_hold_all_ids_in_order(spark):
    ids, start, expected = library_ids(table(spark, ODD, "documents"), "byte_bpe_50k.json", 0), 0, []
    for key in sorted(ids):
        expected.append((key, start, len(ids[key]), checksum(ids[key])))
        start += len(ids[key])
    assert sorted(map(tuple, Q.token_file_round_trip(spark, ODD).collect())) == expected


def test_packed_pieces_cover_every_document(spark):
    ids = library_ids(table(spark, ODD, "documents"), "word_bpe_49k.json", 1)
    found, sizes = {}, {}
    for r in Q.packed_sequences(spark, ODD).collect():
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == checksum(ids[r.doc_id][r.start : r.start + r.length])
        found.setdefault(r.doc_id, []).append((r.start, r.length))
        sizes.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found.keys() == ids.keys()
    for pieces, whole in [(p, len(ids[k])) for k, p in found.items()] + [(p, None) for p in sizes.values()]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
        assert at == whole or whole is None and at <= 2048


def test_nearest_vectors_equal_sorting(spark):
    rows = [(r.vec_id, r.embedding) for r in table(spark, ODD, "embeddings")]
    rows = [(k, [math.floor(64 * x) for x in v]) for k, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for q, own in rows:
        if q % 20 == 0:
            best = sorted((-sum(a * b for a, b in zip(own, v)), k) for k, v in rows if k != q)[:20]
            expected += [(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    got = Q.nearest_vectors(spark, ODD).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_near_duplicates_are_written_as_hex(spark):
    texts = {r.doc_id: r.text for r in table(spark, ODD, "documents")}
    rows = Q.near_duplicates(spark, ODD).collect()
    prints = {r.doc_id: simhash.simhash(r.text) % 2**64 for r in table(spark, ODD, "documents")}
    assert {r.doc_id: r.fingerprint for r in rows} == {k: f"{v:016x}" for k, v in prints.items()} and len(texts) == len(rows)
    of = {r.doc_id: r.component_id for r in rows}
    keys = sorted(prints)
    assert all(of[a] == of[b] for a in keys for b in keys if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert all(of[c] == c <= k for k, c in of.items())


def test_conversations_read_back_with_the_probe(spark):
    turns = {-1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")]}
    for r in sorted(table(spark, SMALL, "conversations"), key=lambda r: (r.conv_id, r.turn)):
        turns.setdefault(r.conv_id, []).append((r.role, r.text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = {r.conv_id: r for r in Q.formatted_conversations(spark, SMALL).collect()}
    assert rows.keys() == turns.keys()
    for key, own in turns.items():
        learned = "".join(text for role, text in own if role == "assistant")
        r = rows[key]
        assert (r.n_turns, r.loss_chars) == (len(own), len(learned)) and r.loss_sha256 == digest(learned)
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in own))


def test_edited_texts_are_compared_in_order(spark):
    rows = sorted(table(spark, ODD, "documents"), key=lambda r: -r.doc_id)
    got = {r.doc_id: r for r in Q.edit_likeness(spark, ODD).collect()}
    for one, other in zip(rows, rows[1:] + rows[:1]):
        text, following, half = one.text or "", other.text or "", len(one.text or "") // 2
        r = got[one.doc_id]
        edited = text[: len(text) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_next == 1 if text == following else 0 <= r.near_next <= 1
        assert (r.fingerprint == r.edited_fingerprint) or text != edited


@pytest.mark.parametrize("job,folds,fold,column", [(Q.toxicity_scores, 5, 0, "toxic"), (Q.quality_scores, 4, 2, "quality")])
def test_held_out_labels_are_predicted(spark, job, folds, fold, column):
    labels = {r.doc_id: r[column] for r in table(spark, SMALL, "labels")}
    rows = job(spark, SMALL).collect()
    assert len(rows) == len(table(spark, SMALL, "documents"))
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % folds == fold) and 0 <= r.score <= 1 for r in rows)
    known = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert known and np.mean([a == b for a, b in known]) > 0.95


def test_held_out_languages_are_predicted(spark):
    langs = {r.doc_id: (r.lang, any(c.isalpha() for c in r.text or "")) for r in table(spark, SMALL, "documents")}
    rows = Q.predicted_languages(spark, SMALL).collect()
    assert len(rows) == len(langs) and all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert all((r.lang_pred == "und") == (not langs[r.doc_id][1]) for r in rows)
    known = [r.lang_pred == langs[r.doc_id][0] for r in rows if r.held_out and langs[r.doc_id][0] and langs[r.doc_id][1]]
    assert np.mean(known) > 0.95


def test_decoded_pieces_are_the_texts(spark):
    rows = {r.doc_id: r for r in Q.piece_round_trip(spark, ODD).collect()}
    for r in table(spark, ODD, "documents"):
        assert rows[r.doc_id].decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
        assert rows[r.doc_id].n_chars == len(r.text or "")
