"""Every stage of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, score string, lang_pred string, _found int, rows int"


def write(rng, syllables, size=60):
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(size))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents and labels, and the documents as rows."""
    rng = random.Random(9)
    syllables = {"one": ["tha", "ing", "wor", "she"], "two": ["schu", "keit", "zür", "pfa"]}
    texts = {i: (write(rng, syllables[lang]), lang) for i, lang in enumerate(["one", "two"] * 60)}
    for i in range(0, 120, 6):
        texts[i] = texts[i][0] + " vileword", texts[i][1]
    texts |= {200: texts[1], 201: texts[1], 202: (None, "one"), 203: ("", None), 204: ("123 !", "two"), 205: (write(rng, ["tha", "ing"], 9000), None)}
    rows = [(i, text, lang, f"s{i}", "kept", i, 1) for i, (text, lang) in texts.items()]
    rows += [rows[3], rows[3], (5, write(rng, syllables["one"]), "one", None, None, None, None)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(i % 6 == 0)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, rows


def kept(df):
    assert df.schema.simpleString() == "struct<" + ",".join(f"{n}:{t if t != 'long' else 'bigint'}" for n, t in (c.split() for c in SCHEMA.split(", "))) + ">"
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stages_keep_whole_rows(spark, corpus):
    root, rows = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    by_language = sorted((r for r in rows if r[0] not in (202, 203, 204)), key=str)
    assert kept(P.identify_language(spark, docs, root)) == by_language
    clean = sorted((r for r in rows if "vileword" not in (r[1] or "")), key=str)
    assert kept(P.remove_toxic(spark, docs, root)) == clean
    single = sorted({r for r in rows if r[0] not in (200, 201, 203, 204)} | {r for r in rows if r[0] == 204}, key=str)
    assert kept(P.drop_near_duplicates(spark, docs, root)) == single


def test_repeated_numbers_are_not_broadcast(spark, corpus):
    root, _ = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    plan = P.drop_near_duplicates(spark, docs, root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def test_empty_tables_pass_through(spark, corpus):
    root, _ = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in P.STAGES:
        assert stage(spark, docs, root).count() == 0


def test_whole_run_packs_what_is_left(spark, corpus):
    root, rows = corpus
    pieces = P.run(spark, root).toPandas()
    left = {r[0] for r in rows if "vileword" not in (r[1] or "")} - {200, 201, 202, 203, 204}
    assert set(pieces.doc_id) == left
    for _, own in pieces[pieces.doc_id != 5].groupby("doc_id"):
        assert own.length.sum() == own.doc_tokens.iloc[0]
