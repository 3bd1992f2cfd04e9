"""Estimators and fitted models checked against brute-force computations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiband.operators.ranking import rank_items
from lexiband.plans import estimates, file_profile, table_profile
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def test_distinct_estimates_within_five_percent(spark, base):
    est = estimates.approx_distinct_words_per_file(spark, base)
    exact = file_profile.corpus_summary(spark, base).where("distinct_words > 0")
    rows = est.join(exact, "file_id", "full").select("file_id", "distinct_estimate", "distinct_words").collect()
    assert rows
    for r in rows:
        assert r.distinct_estimate is not None and r.distinct_words is not None
        assert abs(r.distinct_estimate - r.distinct_words) <= 0.05 * r.distinct_words


def test_heavy_hitters_bounds(spark, base):
    phi, eps = 0.001, 0.0001
    freq = {r.word: r.frequency for r in table_profile.word_frequencies(spark, base).collect()}
    total = sum(freq.values())
    got = {r.word: r.estimate for r in estimates.approx_heavy_hitter_words(spark, base).collect()}
    for word, f in freq.items():
        if f >= phi * total:
            assert word in got
    for word, e in got.items():
        assert freq[word] >= (phi - eps) * total
        assert freq[word] - eps * total <= e <= freq[word] + eps * total


def test_length_quantiles_bounds(spark, base):
    lengths = np.array(
        [len(r.word) for r in table_profile.word_occurrences(spark, base).select("word").collect()]
    )
    t = len(lengths)
    rows = estimates.approx_word_length_quantiles(spark, base).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        assert (lengths <= r.length).sum() >= (r.q - 0.01) * t
        assert (lengths < r.length).sum() <= (r.q + 0.01) * t


def test_zipf_exponent_solves_likelihood_equation(spark):
    base = data_dir("sf0.01")
    fitted = {r.file_id: (r.n, r.s) for r in estimates.zipf_mle_exponent(spark, base).collect()}
    profile = file_profile._profile(spark, base)
    words = rank_items(profile.word_freq, "word", ["file_id"])
    target = {
        r.file_id: (r.n, r.c)
        for r in words.groupBy("file_id", "n")
        .agg((F.sum(F.col("frequency") * F.log("rank")) / F.sum("frequency")).alias("c"))
        .collect()
        if r.n >= 2
    }
    assert set(fitted) <= set(target) and len(fitted) > 0
    for fid, (n, s) in fitted.items():
        logs = np.log(np.arange(1, n + 1))
        c = target[fid][1]
        if s == 0.0:
            assert c >= logs.mean() - 1e-9
        else:
            w = np.exp(-s * logs)
            assert math.isclose(float(w @ logs / w.sum()), c, rel_tol=1e-7, abs_tol=1e-9)


def test_sampled_bands_are_bands_of_the_sample(spark):
    rows = estimates.sampled_word_bands(spark, data_dir("sf0.01"), fraction=0.2, seed=3)
    got = rows.collect()
    assert got and {r.band for r in got} <= {"popular", "common", "rare"}
    popular = sorted((r.rank, r.sample_frequency) for r in got if r.band == "popular")
    assert [p[0] for p in popular] == list(range(1, len(popular) + 1))
    assert all(a[1] >= b[1] for a, b in zip(popular, popular[1:]))


def test_heavy_hitter_bounds_when_summaries_prune(spark):
    import random

    from lexiband.operators.sketches import heavy_hitters

    # Made-up tokens: a few heavy words among thousands of light ones.
    rng = random.Random(7)
    words = ["heavy"] * 900 + ["large"] * 600 + ["mid"] * 260 + [f"w{i}" for i in range(4000) for _ in range(2)]
    rng.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(8)
    phi, eps = 0.05, 0.02  # 50 counters per partition
    total = len(words)
    freq = {}
    for w in words:
        freq[w] = freq.get(w, 0) + 1
    got = {r.word: r.estimate for r in heavy_hitters(df, phi, eps).collect()}
    assert {w for w, f in freq.items() if f >= phi * total} <= set(got)
    for w, e in got.items():
        assert freq[w] >= (phi - eps) * total
        assert freq[w] - eps * total <= e <= freq[w]
