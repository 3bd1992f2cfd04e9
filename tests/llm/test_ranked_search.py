"""Ranked search against scoring every document for every item by the formula, on texts made up here."""

import math
import random
import re

import pytest

from lexiband.llm import ranked_search

DOCS, ITEMS = "doc_id long, text string, score string", "item_id long, text string, doc_id string"


def split(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(docs, items, limit=10):
    found = {i: split(text) for i, text in docs}
    count, length = sum(map(bool, found.values())), sum(map(len, found.values()))
    rows = []
    for item, text in items:
        scores = []
        for doc, words in found.items():
            m = 100 - 90 + (90 * len(words) * count) // max(length, 1)
            score = 0
            for term in set(split(text)):
                tf, df = words.count(term), sum(term in w for w in found.values())
                score += math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * ((1000000000 * tf) // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:limit], 1)]
    return rows


@pytest.mark.parametrize("cells", [1 << 22, 3000])
def test_ranks_equal_the_formula(spark, cells, monkeypatch):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    monkeypatch.setattr(ranked_search, "QUERIES_PER_BLOCK", 9)
    rng = random.Random(4)
    vocabulary = ["Été", "straße", "İx", "a1", "B-2", "c_d", "日本", "x\x00y", "KELVIN K", *(f"w{i}" for i in range(60))]

    def text(longest):
        return " ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=rng.randint(1, longest)))

    docs = [(i, text(60)) for i in range(150)]
    docs += [(200 + i, docs[0][1]) for i in range(30)] + [(300, None), (301, " -- "), (302, ""), (303, "w1 " * 5000)]
    items = [(i, text(12)) for i in range(20)] + [(20, None), (21, "nowhere"), (22, docs[0][1])]
    got = ranked_search.rank_documents(spark.createDataFrame([(*d, "x") for d in docs], DOCS).repartition(3), spark.createDataFrame([(*i, "x") for i in items], ITEMS))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == expected(docs, items)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "one two", ""), (1, "one two", ""), (1, "one two", ""), (2, "three", "")], DOCS)
    items = spark.createDataFrame([(5, "one", ""), (5, "one", ""), (None, "two", "")], ITEMS)
    ranks = ranked_search.rank_documents(docs, items).collect()
    assert sorted((str(r.item_id), r["rank"], r.doc_id) for r in ranks) == [("5", 1, 1), ("5", 2, 1), ("5", 3, None), ("None", 1, 1), ("None", 2, 1), ("None", 3, None)]
    assert ranked_search.rank_documents(docs.where("false"), items).count() == 0
    assert ranked_search.rank_documents(docs, items.where("false")).count() == 0


def test_shared_sets_are_added_once():
    rng = random.Random(1)
    common = set(range(20))
    queries = [common | {rng.randrange(20, 400) for _ in range(5)} for _ in range(50)]
    graph = ranked_search.share_sets(queries, 400)
    additions = sum(map(len, graph.levels)) + sum(len(p) - 1 for p in graph.parts)
    assert additions < sum(len(q) - 1 for q in queries) / 3
    values = ranked_search.np.arange(800).reshape(400, 2) ** 2
    assert graph.scores(values).tolist() == [values[sorted(q)].sum(0).tolist() for q in queries]
