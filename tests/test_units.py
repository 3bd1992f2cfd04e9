"""Tokenising, thresholds, ranks, bands and report layout on small built inputs."""

import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexiband.functions.text import clean_text
from lexiband.functions.thresholds import threshold_columns
from lexiband.operators.bands import band_rows
from lexiband.operators.counts import frequencies, totals
from lexiband.operators.lines import current_lines, first_lines
from lexiband.operators.ranking import rank_large, rank_small
from lexiband.operators.tokens import tokens
from lexiband.plans.file_profile import FileProfile
from tests.conftest import FILE_SCHEMA, LINE_SCHEMA

# (input, clean text, words, letter occurrences)
TOKEN_CASES = [
    ("Don't re-use snake_case; x9y 42ab", "don t re use snake case x y ab", ["don", "re", "use", "snake", "case", "ab"], 22),
    ("Oak OAK  oak ", "oak oak oak", ["oak", "oak", "oak"], 9),
    ("Straße café niño", "stra e caf ni o", ["stra", "caf", "ni"], 11),
    ("abİcd Kelvin", "abi cd kelvin", ["abi", "cd", "kelvin"], 11),
    ("end\nstart", "end start", ["end", "start"], 8),
    ("counterrevolutionaries", "counterrevolutionaries", ["counterrevolutionaries"], 22),
    ("a I x", "a i x", [], 3),
    ("12 -- ?!", "", [], 0),
    ("", "", [], 0),
]


def lines_df(spark, texts, file_id=1):
    rows = [(i + 1, file_id, i + 1, t, datetime(2026, 1, 1)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


@pytest.mark.parametrize("text,clean,words,letters", TOKEN_CASES)
def test_tokenising_cases(spark, text, clean, words, letters):
    df = lines_df(spark, [text])
    assert df.select(clean_text("text")).first()[0] == clean
    got_words = [r.word for r in tokens(df, "word", with_pos=True).orderBy("pos").collect()]
    assert got_words == words
    assert tokens(df, "letter").count() == letters


def test_null_text_gives_no_tokens(spark):
    df = lines_df(spark, [None])
    assert df.select(clean_text("text")).first()[0] is None
    assert tokens(df, "word").count() == 0
    assert tokens(df, "letter").count() == 0


THRESHOLDS = [
    (0, 0, 0, 0, 0),
    (1, 1, 0, 1, 0),
    (2, 1, 0, 2, 1),
    (3, 1, 1, 2, 2),
    (4, 1, 1, 3, 3),
    (5, 1, 2, 3, 4),
    (20, 1, 9, 11, 19),
    (26, 2, 12, 14, 24),
    (40, 2, 19, 21, 38),
    (1000, 50, 475, 525, 950),
]


def test_thresholds_table(spark):
    df = spark.createDataFrame([(t[0],) for t in THRESHOLDS], "n long")
    got = sorted(tuple(r) for r in df.select("n", *threshold_columns("n")).collect())
    assert got == sorted(THRESHOLDS)


def test_thresholds_match_float_formula_for_custom_widths(spark):
    import math

    cases = [(n, h, m, l) for n in (1, 7, 26, 1000, 123457) for h, m, l in ((500, 500, 500), (0, 500, 0), (1000, 2000, 3000), (2500, 0, 7500))]
    df = spark.createDataFrame(cases, "n long, h int, m int, l int")
    got = df.select("n", "h", "m", "l", *threshold_columns("n", "h", "m", "l")).collect()
    for r in got:
        w = 10000 - r.h - r.m - r.l
        assert r.popular_max == math.ceil(r.n * r.h / 10000 - 1e-12)
        assert r.common_min == (r.n * (2 * r.h + w)) // 20000
        assert r.common_max == -((-r.n * (20000 - 2 * r.l - w)) // 20000)
        assert r.rare_min == (r.n * (10000 - r.l)) // 10000


def test_ties_and_overlapping_bands(spark):
    df = lines_df(spark, ["pear fig pear fig kiwi plum"])
    freq = frequencies(tokens(df, "word"), "word")
    ranked = rank_large(freq, "word")
    assert [(r.rank, r.word, r.frequency) for r in ranked.orderBy("rank").collect()] == [
        (1, "fig", 2),
        (2, "pear", 2),
        (3, "kiwi", 1),
        (4, "plum", 1),
    ]
    rows = band_rows(ranked).collect()
    got = sorted((r.rank, r.band) for r in rows)
    assert got == [(1, "common"), (1, "popular"), (2, "common"), (3, "common"), (3, "rare"), (4, "rare")]


def test_ranks_over_several_ranges_equal_plain_window(spark):
    texts = ["alpha beta gamma alpha beta alpha", "aa ab ac ad ba bb bc zz zz zz", "delta epsilon beta beta"]
    df = spark.createDataFrame(
        [(i, f, 1, t, datetime(2026, 1, 1)) for i, (f, t) in enumerate([(1, x) for x in texts] + [(2, x) for x in texts[:2]])],
        LINE_SCHEMA,
    )
    freq = frequencies(tokens(df, "word", keep=["file_id"]), "word", ["file_id"])
    b = sorted(tuple(r) for r in rank_small(freq, "word", ["file_id"]).collect())
    for ranges in (1, 2, 5, 9):
        a = sorted(tuple(r) for r in rank_large(freq, "word", ["file_id"], ranges=ranges).collect())
        assert a == b


def test_current_and_first_versions(spark):
    rows = [
        (1, 5, 1, "old", datetime(2026, 1, 1)),
        (1, 5, 1, "old", datetime(2026, 1, 1)),  # exact repeat
        (2, 5, 1, "new", datetime(2026, 2, 1)),
        (3, 5, 1, "tie", datetime(2026, 2, 1)),  # same time, greater id wins
        (4, 5, 2, None, datetime(2026, 1, 3)),
    ]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    cur = {r.line_no: (r.line_id, r.text) for r in current_lines(df).collect()}
    first = {r.line_no: (r.line_id, r.text) for r in first_lines(df).collect()}
    assert cur == {1: (3, "tie"), 2: (4, None)}
    assert first == {1: (1, "old"), 2: (4, None)}


def test_report_layout(spark):
    lines = lines_df(spark, ["pear fig pear fig kiwi plum", "a"], file_id=7)
    files = spark.createDataFrame(
        [(7, "s3://b", "in", "fruit.txt", "novels", "en", None, datetime(2026, 1, 1), None),
         (8, "s3://b", "in", "empty.txt", "novels", "en", None, datetime(2026, 1, 1), None)],
        FILE_SCHEMA,
    )
    report = FileProfile(lines, files).report().orderBy("file_id", "line_no").collect()
    fruit = [r.line for r in report if r.file_id == 7]
    empty = [r.line for r in report if r.file_id == 8]
    assert [r.line_no for r in report if r.file_id == 7] == list(range(1, len(fruit) + 1))
    # 6 word band rows and the letters a,e,f,g,i,k,l,p,r,u (10 letters: 1 + 3 + 2 rows)
    assert len(empty) == 56
    assert len(fruit) == 56 + 6 + 6
    assert fruit[0] == "-" * 93 and fruit[1] == "Output for file: fruit.txt"
    assert fruit[3:9] == [
        "Total number of words: 6",
        "Total number of distinct words: 4",
        "Popular words threshold: 1",
        "Common words left threshold: 1",
        "Common words right threshold: 3",
        "Rare words threshold: 3",
    ]
    assert fruit[11:17] == ["Popular Words", "+----+----+---------+", "|Rank|Word|Frequency|", "+----+----+---------+", "|   1| fig|        2|", "+----+----+---------+"]
    assert empty[11:16] == ["Popular Words", "+----+----+---------+", "|Rank|Word|Frequency|", "+----+----+---------+", "+----+----+---------+"]
    assert fruit[-1] == "-" * 93


def test_totals_of_empty_input(spark):
    df = lines_df(spark, ["12 34"])
    t = totals(frequencies(tokens(df, "word"), "word"), "word").first()
    assert (t.total_words, t.distinct_words) == (0, 0)


def python_words(text):
    return re.findall("[a-z]{2,}", text.lower())


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="İ"), max_size=40), min_size=1, max_size=6))
def test_tokens_match_python_regex(spark, texts):
    df = lines_df(spark, texts)
    got = sorted((r.line_no, r.pos, r.word) for r in tokens(df, "word", keep=["line_no"], with_pos=True).collect())
    exp = sorted((i + 1, p + 1, w) for i, t in enumerate(texts) for p, w in enumerate(python_words(t)))
    assert got == exp
    cleaned = df.select(clean_text("text").alias("c")).select("c", clean_text("c").alias("cc")).collect()
    assert all(r.c == r.cc and re.fullmatch("([a-z]+( [a-z]+)*)?", r.c) for r in cleaned)


def test_grouped_run_equals_separate_runs(spark):
    texts_a = ["one two two three", "three three"]
    texts_b = ["two four four", "five"]
    both = lines_df(spark, texts_a, 1).unionByName(lines_df(spark, texts_b, 2))
    freq = frequencies(tokens(both, "word", keep=["file_id"]), "word", ["file_id"])
    grouped = {(r.file_id, r.rank, r.word) for r in rank_large(freq, "word", ["file_id"]).collect()}
    for fid, texts in ((1, texts_a), (2, texts_b)):
        alone = frequencies(tokens(lines_df(spark, texts, fid), "word"), "word")
        ranks = {(fid, r.rank, r.word) for r in rank_large(alone, "word").collect()}
        assert ranks == {g for g in grouped if g[0] == fid}


def test_results_ignore_partitioning(spark):
    df = lines_df(spark, [f"w{i % 7} x{i % 3} common" for i in range(200)]).withColumn("text", F.regexp_replace("text", "[0-9]", "q"))
    a = sorted(tuple(r) for r in rank_large(frequencies(tokens(df.repartition(1), "word"), "word"), "word").collect())
    b = sorted(tuple(r) for r in rank_large(frequencies(tokens(df.repartition(7), "word"), "word"), "word").collect())
    assert a == b


def test_ranks_of_words_with_common_prefixes(spark):
    # Made-up words sharing prefixes at every level, all with frequency 1.
    words = ["co", "cob", "coal", "coat", "cobalt", "cobb", "cobble", "cobbler", "cobblestones", "cobblestonesx", "cp", "zz"]
    df = lines_df(spark, [" ".join(words), None, "CO co"])
    freq = frequencies(tokens(df, "word", keep=["file_id"]), "word", ["file_id"])
    expected = sorted(tuple(r) for r in rank_small(freq, "word", ["file_id"]).collect())
    for ranges in (1, 3, 7):
        assert sorted(tuple(r) for r in rank_large(freq, "word", ["file_id"], ranges=ranges).collect()) == expected


def test_report_line_counts_follow_band_sizes(spark):
    from lexiband.plans.file_profile import corpus_report, report_sizes
    from tests.conftest import data_dir

    base = data_dir("sf0.001")
    sizes = report_sizes(spark, base)
    lines = corpus_report(spark, base).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("c"), F.max("line_no").alias("m"), F.min("line_no").alias("a")
    )
    joined = sizes.join(lines, "file_id")
    assert joined.count() == sizes.count()
    assert joined.where("c != report_lines or m != report_lines or a != 1").count() == 0


def test_ranks_with_two_nullable_corpus_keys(spark):
    rows = [
        ("news", "en", "alpha beta beta gamma"),
        ("news", None, "beta beta delta"),
        (None, None, "alpha alpha zeta"),
        ("news", "en", "gamma gamma"),
        (None, "de", "eins zwei zwei"),
    ]
    df = spark.createDataFrame(rows, "collection string, lang string, text string")
    keys = ["collection", "lang"]
    freq = frequencies(tokens(df, "word", keep=keys), "word", keys)
    def norm(df):
        return sorted(tuple("" if v is None else v for v in r) for r in df.collect())

    expected = norm(rank_small(freq, "word", keys))
    for ranges in (1, 6):
        assert norm(rank_large(freq, "word", keys, ranges=ranges)) == expected
    assert {(r.collection, r.lang) for r in rank_large(freq, "word", keys).collect()} == {
        ("news", "en"),
        ("news", None),
        (None, None),
        (None, "de"),
    }
