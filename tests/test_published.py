"""Published versions, lookups in the word index, and the search for similar files, on small inputs made up here."""

import glob
import math
import random

import pytest

from lexiband.plans import collocations, word_index


def test_a_lookup_reads_few_files(spark, scratch):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(2000)]
    rows = [(i % 7, i, " ".join([*rng.choices(words, k=9), "the", "the"])) for i in range(3000)]
    index = word_index.write_index(spark.createDataFrame(rows, "file_id long, line_no long, text string"), scratch, parts=16)
    assert len(index.inputFiles()) == 16
    rare = words[5]
    found = word_index.look_up(spark, scratch, rare)
    assert len(found.inputFiles()) <= 2
    expected = {(f, n): [i + 1 for i, w in enumerate(t.split()) if w == rare] for f, n, t in rows if rare in t.split()}
    assert {(r.file_id, r.line_no): r.positions for r in found.collect()} == expected
    # A common word takes up more than one file.
    assert word_index.look_up(spark, scratch, "the").count() == 3000 and len(word_index.look_up(spark, scratch, "the").inputFiles()) > 1
    assert word_index.look_up(spark, scratch, "zzz").count() == 0


def test_common_words_are_totalled_like_others(spark):
    rows = [("the cat the dog the cat",), ("no no no",), ("one",), ("",), (None,)]
    lines = spark.createDataFrame(rows, "text string")
    results = [sorted(map(tuple, collocations.word_pairs(lines, common).collect())) for common in (1, 3, 1000)]
    assert results[0] == results[1] == results[2]
    assert ("no", "no", 2, 7 / 2) in results[0] and sum(r[2] for r in results[0]) == 7
    assert collocations.word_pairs(lines.where("false")).count() == 0
