"""Exact duplicates, repeated lines and similar documents against brute force on small rows made up here."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from lexiband.llm import exact_dedup, jaccard_join, line_dedup
from lexiband.llm.components import connected_components

DOCS = "doc_id long, text string, kept boolean, digest string"


def ascii_lower(text):
    return text.translate({ord(c): c.lower() for c in string.ascii_uppercase})


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))


def documents(spark, texts):
    """Documents with two further columns whose names also occur in results."""
    return spark.createDataFrame([(i, t, None, "x") for i, t in texts], DOCS)


def varied_texts(seed=3):
    """Prose of made-up words with copies, near copies, short, blank and null texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(300)]
    bases = [rng.choices(vocabulary, k=n) for n in (3, 4, 5, 6, 9, 20, 40, 80, 200)]
    texts = [None, "", " \t\n", "One", "one", "ONE ", "É a b c d e", "é a b c d e"]
    for base in bases:
        for _ in range(14):
            changed = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4, 8])):
                at = rng.randrange(len(changed))
                changed[at : at + rng.choice([0, 1, 1])] = [rng.choice(vocabulary)]
            texts.append(" ".join(changed))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_exact_duplicates(spark):
    texts = varied_texts() + [(1000 + i, "The Same") for i in range(40)] + [(2000, "the same")]
    # So few counters are tracked that both ways, frequent and ordinary, are used.
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(documents(spark, texts), tracked=8).collect()}
    groups = {}
    for i, text in texts:
        groups.setdefault(ascii_lower(text or ""), []).append(i)
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_odd_rows(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b")])
    got = sorted((str(r.doc_id), r.kept, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect())
    assert got == [("1", True, 3), ("1", True, 3), ("None", False, 3), ("None", True, 1)]
    assert exact_dedup.exact_duplicates(documents(spark, [])).count() == 0


def brute_components(texts):
    sets = {}
    for i, text in texts:
        found = split_words(text)
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize("seed", [3, 4])
def test_similar_documents(spark, seed):
    texts = varied_texts(seed)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(documents(spark, texts)).collect()}
    assert got == brute_components(texts)


def test_similar_documents_odd_rows(spark):
    assert jaccard_join.similar_documents(documents(spark, [])).count() == 0
    docs = documents(spark, [(None, "a b"), (5, "a b"), (5, "a b"), (6, None)])
    got = sorted(tuple(r) for r in jaccard_join.similar_documents(docs).fillna(-1).collect())
    assert got == [(-1, 1, -1), (5, 1, 5), (5, 1, 5), (6, 0, 6)]


def test_connected_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(51)}, 100: 100, 101: 100}


def word_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def near_lines(a, b):
    """Equal but for one word in twenty, or for one word in lines of six words or more."""
    edits = max(1, max(len(a), len(b)) // 20)
    return min(len(a), len(b)) >= 6 and abs(len(a) - len(b)) <= edits >= len(set(a) - set(b)) and word_distance(a, b) <= edits


def brute_lines(texts):
    """(doc_id, line_no) of every line with an earlier equal or near line that stays."""
    seen, dropped = [], set()
    for i, text in sorted((i, t) for i, t in texts if t is not None):
        for n, line in enumerate(text.split("\n")):
            found = split_words(line.lower())
            if found:
                if any(found == o or near_lines(found, o) for o in seen):
                    dropped.add((i, n))
                else:
                    seen.append(found)
    return dropped


def test_repeated_lines(spark):
    rng = random.Random(5)
    lines = [t for _, t in varied_texts() if t and "\n" not in t]
    texts = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 5)))) for i in range(60)] + [(60, None), (61, ""), (62, "\n\n")]
    report = line_dedup.line_report(documents(spark, texts)).collect()
    assert {(r.doc_id, n) for r in report for n in r.dropped_lines} == brute_lines(texts)
    assert {r.doc_id: r.n_lines for r in report} == {i: len(t.split("\n")) if t is not None else 0 for i, t in texts}


def test_long_lines_with_several_words_changed(spark):
    rng = random.Random(11)
    texts = []
    for n in (38, 40, 41, 59, 60, 100, 137, 400):
        base = [f"w{rng.randrange(3000)}" for _ in range(n)]
        for edits in (0, n // 20, n // 20 + 1, n // 20):
            changed = list(base)
            # Evenly spread, so that the runs between the edits are as short as can be.
            for k in range(edits):
                at = (k + 1) * n // (edits + 1)
                changed[at] = f"x{rng.randrange(10**6)}"
            texts.append((len(texts), " ".join(changed)))
    texts += [(len(texts) + i, " ".join(["again and", *["again"] * n, *"and so on"])) for i, n in enumerate((60, 62, 70, 71))]
    got = {r.doc_id: r.copied_from for r in line_dedup.line_report(documents(spark, texts)).collect()}
    words = {i: text.split() for i, text in texts}
    for i in words:
        stays = [o for o in range(i) if not got[o] and near_lines(words[i], words[o])]
        assert len(got[i]) == min(len(stays), 1) and set(got[i]) <= set(stays)


@pytest.mark.parametrize("size", [9, 60])
def test_lines_that_change_little_by_little_stay(spark, size):
    edits, words, texts = max(1, size // 20), [f"w{i}" for i in range(size)], []
    for step in range(5):
        texts.append((step, " ".join(words)))
        for i in range(edits):
            words[step * edits + i] = f"x{step}-{i}"
    got = {r.doc_id: r.copied_from for r in line_dedup.line_report(documents(spark, texts)).collect()}
    # Each line is near the next one, and every other one stays.
    assert got == {0: [], 1: [0], 2: [], 3: [2], 4: []}


def quoting_lines(count):
    """Lines around one passage of 50 words; every fifth has a near copy with one word changed."""
    rng = random.Random(3)
    passage, lines = [f"p{i}" for i in range(50)], []
    for i in range(count):
        own = [f"o{rng.randrange(10**6)}" for _ in range(16)]
        lines.append(own[:8] + passage + own[8:])
        if i % 5 == 0:
            lines.append(own[:8] + passage + own[8:15] + ["changed"])
    return [(i, " ".join(line)) for i, line in enumerate(lines)]


def test_lines_that_quote_one_passage(spark):
    texts = quoting_lines(60)
    report = line_dedup.line_report(documents(spark, texts)).collect()
    assert {(r.doc_id, n) for r in report for n in r.dropped_lines} == brute_lines(texts)


def test_a_quoted_passage_makes_no_pairs(spark):
    texts = documents(spark, quoting_lines(200))
    lines = texts.select(F.col("doc_id").alias("at"), F.lit(66).alias("count"), line_dedup._word_codes(F.col("text"), 0).alias("code0"))
    meeting = line_dedup._on_rare_runs(lines).groupBy("run").count().agg(F.sum(F.expr("count * (count - 1) / 2"))).first()[0]
    # At most one for each rare run of the 40 pairs of near copies.
    assert 40 <= meeting <= 40 * 13


def test_documents_without_repeated_lines(spark):
    first = "first line here\nOne"
    docs = documents(spark, [(1, first), (2, "First  line here\nsomething new\nOne"), (3, "first line here"), (4, ""), (5, None)])
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: first, 2: "something new", 4: "", 5: None}
    unspaced = documents(spark, [(1, "同じ段落です。\n\nhttps://a.example/b"), (2, "新しい段落。\n\n同じ段落です。"), (3, "https://a.example/b")])
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(unspaced).collect()}
    assert got == {1: "同じ段落です。\n\nhttps://a.example/b", 2: "新しい段落。\n"}
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns
    assert line_dedup.line_report(documents(spark, [])).count() == 0
