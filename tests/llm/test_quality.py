"""The quality network against a plain loop over bytes, on held-out documents, and with odd rows."""

import random

import numpy as np

from lexiband.llm import quality
from tests.conftest import data_dir

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, quality int, text string"


def test_scores_equal_a_plain_loop():
    rng = np.random.default_rng(3)
    filters = quality.FILTERS * len(quality.WIDTHS)
    tables = [rng.normal(size=(w, 512, quality.FILTERS)) for w in quality.WIDTHS]
    net = quality.QualityNetwork(tables, rng.normal(size=2 * filters) / 20, rng.normal(size=1))
    texts = [b"", b"a", b"one one one one one", bytes(rng.integers(1, 256, 249, np.uint8)), b"some words, again some words; " * 3000]
    for text, score in zip(texts, net.scores(texts), strict=True):
        data = quality.pad(text)
        codes = [int(b) for b in data]
        for i in range(len(text)):
            run = bytes(data[i : i + quality.RUN])
            if len(run) == quality.RUN and any(bytes(data[i - k : i - k + quality.RUN]) == run for k in range(1, min(i, quality.REACH) + 1)):
                codes[i] += 256
        chunks = []
        for start in range(0, len(data), quality.STEP) if len(text) < 1000 else ():
            responses = [
                [sum(table[k][codes[i + k]] for k in range(len(table))) for i in range(start, start + quality.STEP) if i + len(table) <= len(codes)] for table in tables
            ]
            chunks.append(np.concatenate([np.max(r, 0) for r in responses]))
        if chunks:
            logit = np.concatenate([np.mean(chunks, 0), np.max(chunks, 0)]) @ net.dense + net.bias[0]
            assert abs(score - 1 / (1 + np.exp(-logit))) < 1e-9
    # A text's score doesn't depend on the texts beside it.
    assert np.allclose(net.scores(texts), [net.scores([t])[0] for t in texts])


def test_held_out_accuracy(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    held_out = "crc32(cast(doc_id as string)) % 4 = 2"
    net = quality.fit(docs.where(f"not {held_out}"), labels)
    scored = quality.score(docs.where(held_out), net).join(labels.where("quality is not null"), "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.97


def test_odd_rows(spark):
    rng = random.Random(1)
    docs = [(i, "".join(rng.choices("abc " if i % 2 else "xyz ", k=300)), None) for i in range(40)]
    docs += [(None, "abc", None), (50, None, None), (51, "", None), (51, "", None), (52, "ab c" * 100_000, None)]
    labels = [(i, i % 2, "") for i in range(40)] * 2 + [(None, 1, ""), (50, 1, ""), (51, None, ""), (99, 0, "")]
    docs, labels = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)
    net = quality.fit(docs, labels)
    got = quality.score(docs, net).collect()
    assert len(got) == 45 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    assert all((r.score > 0.5) == r.doc_id % 2 for r in got if r.doc_id is not None and r.doc_id < 40)
    assert len({r.score for r in got if r.doc_id in (50, 51)}) == 1
    assert quality.fit(docs, labels.where("quality = 1")) is None
    assert [r.score for r in quality.score(docs.limit(1), None).collect()] == [0.5]
    assert quality.score(docs.where("false"), net).count() == 0
