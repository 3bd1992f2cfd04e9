"""Estimates and fitted models of word rankings.

``approx_*`` and ``sampled_word_bands`` trade exactness for bounded cost;
the Zipf fits summarise each file's ranking by one exponent.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.operators.bands import band_rows
from lexiband.operators.counts import frequencies
from lexiband.operators.lines import current_lines
from lexiband.operators.ranking import rank_items
from lexiband.operators.sketches import approx_distinct, heavy_hitters, length_quantiles
from lexiband.operators.tokens import tokens
from lexiband.sources.tables import read_table

FILE = ["file_id"]


def _current(spark: SparkSession, base: str) -> DataFrame:
    return current_lines(read_table(spark, base, "text_lines"))


def _registered(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "corpus_files").select("file_id")


def approx_distinct_words_per_file(spark: SparkSession, base: str, lg_config_k: int = 14) -> DataFrame:
    """file_id, distinct_estimate for every registered file with words."""
    words = tokens(_current(spark, base), "word", keep=FILE)
    est = approx_distinct(words, "word", FILE, lg_config_k)
    return est.join(_registered(spark, base), "file_id", "left_semi")


def approx_heavy_hitter_words(spark: SparkSession, base: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """word, estimate for words making up at least ``phi`` of all occurrences."""
    return heavy_hitters(tokens(_current(spark, base), "word"), phi, eps)


def approx_word_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """q, length for q in 0.5, 0.9, 0.99 over all word occurrences."""
    return length_quantiles(tokens(_current(spark, base), "word"))


def sampled_word_bands(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """band, rank, word, sample_frequency, estimated_frequency from a line sample.

    A Bernoulli sample of the lines, drawn by a hash of file and line number
    so that all reads of a line stay together, is profiled as one corpus; its
    ranks estimate the whole table's, and sample counts scaled by 1/fraction
    estimate the full frequencies.
    """
    draw = F.pmod(F.xxhash64("file_id", "line_no", F.lit(seed)), F.lit(1_000_000))
    sample = current_lines(read_table(spark, base, "text_lines").where(draw < F.lit(fraction * 1_000_000)))
    ranked = rank_items(frequencies(tokens(sample, "word"), "word"), "word")
    rows = band_rows(ranked)
    return rows.select(
        "band",
        "rank",
        "word",
        F.col("frequency").alias("sample_frequency"),
        (F.col("frequency") / F.lit(fraction)).alias("estimated_frequency"),
    )


def _file_ranks(spark: SparkSession, base: str) -> DataFrame:
    freq = frequencies(tokens(_current(spark, base), "word", keep=FILE), "word", FILE)
    freq = freq.join(_registered(spark, base), "file_id", "left_semi")
    return rank_items(freq, "word", FILE)


def zipf_slope_per_file(spark: SparkSession, base: str) -> DataFrame:
    """file_id, n, slope, intercept of ln(frequency) on ln(rank), files with n >= 2."""
    ranked = _file_ranks(spark, base).select(
        "file_id", "n", F.log(F.col("rank")).alias("x"), F.log(F.col("frequency")).alias("y")
    )
    sums = ranked.groupBy("file_id", "n").agg(
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    ).where(F.col("n") >= 2)
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    slope = (n * F.col("sxy") - sx * sy) / (n * F.col("sxx") - sx * sx)
    return sums.select("file_id", n.cast("long").alias("n"), slope.alias("slope"), sx, sy).select(
        "file_id", "n", "slope", ((sy - F.col("slope") * sx) / F.col("n")).alias("intercept")
    )


def zipf_exponent_solver(exact_terms: int = 100_000):
    """A vectorised (n, target) -> s solver, built as a closure so it ships to workers by value.

    s is the exponent >= 0 whose expected ln(rank) on ranks 1..n equals the
    target (the observed mean ln(rank)); it is 0 when no positive solution
    exists. The expectation falls as s grows, so bisection finds the root.
    The sums over ranks are exact up to ``exact_terms``; beyond that the tail
    is an Euler-Maclaurin sum whose integrals are taken by composite
    Gauss-Legendre quadrature in ln(rank), so the work per file is bounded
    however large its vocabulary.
    """
    nodes, weights = np.polynomial.legendre.leggauss(24)
    m = exact_terms
    logs = np.log(np.arange(1, m + 1, dtype=np.float64))

    def tail(n, s):
        # Sums of x^-s and x^-s ln x over x = m+1 .. n.
        a, b = np.log(m + 1.0), np.log(float(n))
        edges = np.linspace(a, b, 41)
        lo, hi = edges[:-1, None], edges[1:, None]
        u = (lo + hi) / 2 + (hi - lo) / 2 * nodes[None, :]
        w = (hi - lo) / 2 * weights[None, :]
        g = np.exp((1.0 - s) * u)  # x^-s dx with x = e^u
        i0, i1 = float((w * g).sum()), float((w * g * u).sum())

        def f0(x, d):
            return [x**-s, -s * x ** (-s - 1), None, -s * (s + 1) * (s + 2) * x ** (-s - 3)][d]

        def f1(x, d):
            lx = np.log(x)
            if d == 0:
                return x**-s * lx
            if d == 1:
                return x ** (-s - 1) * (1 - s * lx)
            return x ** (-s - 3) * (-s * (s + 1) * (s + 2) * lx + 3 * s * s + 6 * s + 2)

        x0, x1 = m + 1.0, float(n)
        t0 = i0 + (f0(x0, 0) + f0(x1, 0)) / 2 + (f0(x1, 1) - f0(x0, 1)) / 12 - (f0(x1, 3) - f0(x0, 3)) / 720
        t1 = i1 + (f1(x0, 0) + f1(x1, 0)) / 2 + (f1(x1, 1) - f1(x0, 1)) / 12 - (f1(x1, 3) - f1(x0, 3)) / 720
        return t0, t1

    def mean_log_rank(k, s):
        head = min(k, m)
        w = np.exp(-s * logs[:head])
        s0, s1 = float(w.sum()), float(np.dot(w, logs[:head]))
        if k > m:
            t0, t1 = tail(k, s)
            s0, s1 = s0 + t0, s1 + t1
        return s1 / s0

    def solve(n: pd.Series, target: pd.Series) -> pd.Series:
        out = []
        for k, c in zip(n.astype("int64"), target.astype("float64")):
            k = int(k)
            if k < 2 or not c < mean_log_rank(k, 0.0):
                out.append(0.0)
                continue
            lo, hi = 0.0, 1.0
            while mean_log_rank(k, hi) > c and hi < 1e6:
                lo, hi = hi, hi * 2
            for _ in range(200):
                mid = (lo + hi) / 2
                if mean_log_rank(k, mid) > c:
                    lo = mid
                else:
                    hi = mid
                if hi - lo <= 1e-13 * max(1.0, hi):
                    break
            out.append((lo + hi) / 2)
        return pd.Series(out, dtype="float64")

    return solve


def zipf_mle_exponent(spark: SparkSession, base: str) -> DataFrame:
    """file_id, n, s: maximum-likelihood Zipf exponent of each file's ranking.

    Spark reduces every file to two numbers, n and the mean ln(rank) of its
    word occurrences; a small vectorised helper then solves the likelihood
    equation per file.
    """
    ranked = _file_ranks(spark, base)
    stats = ranked.groupBy("file_id").agg(
        F.first("n").alias("n"),
        (F.sum(F.col("frequency") * F.log(F.col("rank"))) / F.sum("frequency")).alias("c"),
    ).where(F.col("n") >= 2)
    solve = F.pandas_udf(zipf_exponent_solver(), "double")
    return stats.select("file_id", F.col("n").cast("long").alias("n"), solve("n", "c").alias("s"))
