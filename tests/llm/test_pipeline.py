"""Stages of the pipeline on small rows made up here."""

import random

import corpus_pipeline
from lexiband.llm import language_id
from tests.conftest import data_dir

DOCS = "doc_id long, lang string, text string"


def test_documents_stay_if_no_language_could_be_learned(spark):
    docs = spark.createDataFrame([(1, None, "some words"), (None, None, "12 !"), (None, None, "more words"), (3, None, None)], DOCS)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.text for r in kept.collect()) == ["more words", "some words"]


def test_the_network_rejects_texts_between_languages(spark):
    rng = random.Random(9)
    letters = {"xx": "abcdef", "yy": "ghijkl", "zz": "mnopqr"}
    rows = [(i, lang, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(40))) for i, lang in enumerate(["xx", "yy", "zz"] * 60)]
    net = language_id.fit(spark.createDataFrame(rows, DOCS))
    # The same id twice: each row is judged by itself.
    mixed = " ".join(rows[k][2] for k in (0, 1, 2)) * 20
    docs = spark.createDataFrame([*rows, (0, None, mixed)], DOCS)
    kept = [r.text for r in language_id.keep_clear(docs, net).collect()]
    assert sorted(kept) == sorted(t for _, _, t in rows)


def test_clean_documents_keep_their_place(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    lettered = docs.where(r"text rlike '\\p{L}'").count()
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").count()
    assert kept >= 0.99 * lettered


def test_one_row_of_each_group_of_similar_documents_stays(spark):
    first, second, third = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(5, "x", first), (5, "x", first), (7, "x", first + " end"), (None, "x", first), (None, "x", second), (None, "x", second + " end"),
            (9, "x", third), (9, "x", "quite another text"), (None, "x", "a text of its own")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    got = sorted((r.doc_id or 0, r.text.removesuffix(" end")) for r in kept.collect())
    assert kept.columns == docs.columns
    assert got == sorted([(5, first), (0, second), (9, third), (9, "quite another text"), (0, "a text of its own")])
