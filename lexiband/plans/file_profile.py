"""Profiles of every registered file, each file taken as its own corpus.

The frequency tables are keyed by ``file_id``; lines of files missing from
``corpus_files`` are counted with the rest and dropped when the per-file
results meet the manifest, so no join touches the line-level data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiband.functions.thresholds import band_bounds, band_size
from lexiband.operators.bands import band_rows, with_thresholds
from lexiband.operators.counts import frequencies
from lexiband.operators.keys import join_on
from lexiband.operators.lines import current_lines
from lexiband.operators.profile import (
    SUMMARY_COLUMNS,
    all_band_rows,
    corpus_counts,
    frequency_tables,
    materialized_frequency_tables,
    ranked_tables,
    summarize,
)
from lexiband.operators.ranking import rank_items
from lexiband.operators.report import report_lines
from lexiband.operators.tokens import tokens
from lexiband.sources.scratch import materialize
from lexiband.sources.tables import read_table

FILE = ("file_id",)


class FileProfile:
    """Frequency tables, summary, band rows and report of a set of files.

    ``lines`` are raw line reads; ``files`` the manifest rows to profile.
    Tables are built lazily and shared, so one job plans them once.
    """

    def __init__(
        self,
        lines: DataFrame,
        files: DataFrame,
        by: Sequence[str] = FILE,
        materialized: bool = False,
        versioned: bool = True,
    ):
        self.by = list(by)
        self.files = files
        self.materialized = materialized
        # Raw reads need their current versions; lines read from files are final.
        self.current = current_lines(lines) if versioned else lines
        if materialized:
            # Read by totals, ranks, band rows and report widths alike.
            self.word_freq, self.letter_freq = materialized_frequency_tables(self.current, self.by)
        else:
            self.word_freq, self.letter_freq = frequency_tables(self.current, self.by)

    def summary(self, extra: Sequence[str] = ()) -> DataFrame:
        corpora = self.files.select(*self.by, *extra)
        counts = corpus_counts(self.word_freq, self.letter_freq, self.by)
        return summarize(counts, self.by, corpora=corpora).select(*self.by, *extra, *SUMMARY_COLUMNS)

    def bands(self) -> DataFrame:
        words, letters = ranked_tables(self.word_freq, self.letter_freq, self.by, self.materialized)
        rows = all_band_rows(words, letters, self.by)
        return join_on(rows, self.files.select(*self.by), self.by, "left_semi")

    def report(self, name: str = "file_name", summary: DataFrame | None = None, bands: DataFrame | None = None) -> DataFrame:
        """Report lines; pass ``summary`` / ``bands`` already written to reuse them."""
        if summary is None:
            summary = self.summary(extra=(name,))
            if self.materialized:
                summary = materialize(summary, "summary")
        if bands is None:
            bands = self.bands()
            if self.materialized:
                bands = materialize(bands, "band-rows")
        return report_lines(summary, bands, self.by, name)


def _profile(spark: SparkSession, base: str, materialized: bool = False) -> FileProfile:
    files = read_table(spark, base, "corpus_files")
    return FileProfile(read_table(spark, base, "text_lines"), files, materialized=materialized)


def corpus_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per registered file: totals and the eight cut-offs."""
    return _profile(spark, base).summary()


def corpus_bands(spark: SparkSession, base: str) -> DataFrame:
    """file_id, kind, band, rank, item, frequency for every file."""
    return _profile(spark, base).bands().select("file_id", "kind", "band", "rank", "item", "frequency")


def corpus_report(spark: SparkSession, base: str) -> DataFrame:
    """file_id, line_no, line: each registered file's text report."""
    return _profile(spark, base, materialized=True).report().select("file_id", "line_no", "line")


def collection_word_bands(spark: SparkSession, base: str) -> DataFrame:
    """collection, band, rank, word, frequency: each collection as one corpus."""
    files = read_table(spark, base, "corpus_files").select("file_id", "collection")
    current = current_lines(read_table(spark, base, "text_lines"))
    per_file = frequencies(tokens(current, "word", keep=FILE), "word", FILE)
    # Count per file first, then re-key the much smaller table by collection.
    per_collection = (
        per_file.join(files, "file_id")
        .groupBy("collection", "word")
        .agg(F.sum("frequency").cast("long").alias("frequency"))
    )
    ranked = rank_items(per_collection, "word", ["collection"])
    return band_rows(ranked, ["collection"]).select("collection", "band", "rank", "word", "frequency")


def top_words_per_file(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """file_id, rank, word, frequency for ranks 1..k of every registered file."""
    prof = _profile(spark, base)
    # A per-file limit lets Spark keep only k rows per file and task before
    # the shuffle (window group limit), however large a file's vocabulary.
    order = Window.partitionBy("file_id").orderBy(F.desc("frequency"), F.asc("word"))
    ranked = prof.word_freq.select("*", F.row_number().over(order).cast("long").alias("rank"))
    top = ranked.where(F.col("rank") <= k)
    return top.join(prof.files.select("file_id"), "file_id", "left_semi").select("file_id", "rank", "word", "frequency")


def letter_ranks_per_file(spark: SparkSession, base: str) -> DataFrame:
    """file_id, rank, letter, frequency: every registered file's full letter ranking."""
    prof = _profile(spark, base)
    ranked = rank_items(prof.letter_freq, "letter", FILE)
    return ranked.join(prof.files.select("file_id"), "file_id", "left_semi").select("file_id", "rank", "letter", "frequency")


def report_sizes(spark: SparkSession, base: str) -> DataFrame:
    """file_id, word_band_rows, letter_band_rows, report_lines for every registered file.

    Band sizes follow from the cut-offs alone, so this sizes report storage
    from the summary without ranking anything.
    """
    summary = _profile(spark, base).summary()
    sizes = {}
    for kind in ("word", "letter"):
        n = F.col(f"distinct_{kind}s")
        bounds = [
            (F.lit(1), F.col(f"{kind}_popular_max")),
            (F.col(f"{kind}_common_min"), F.col(f"{kind}_common_max")),
            (F.col(f"{kind}_rare_min"), n),
        ]
        sizes[kind] = sum((band_size(lo, hi, n) for lo, hi in bounds), F.lit(0)).cast("long")
    return summary.select(
        "file_id",
        sizes["word"].alias("word_band_rows"),
        sizes["letter"].alias("letter_band_rows"),
        (F.lit(56) + sizes["word"] + sizes["letter"]).cast("long").alias("report_lines"),
    )


def lang_word_bands(spark: SparkSession, base: str) -> DataFrame:
    """lang, band, rank, word, frequency: each language label's files as one corpus.

    Files without a label form their own corpus (lang null); lines of
    unknown files are left out.
    """
    files = read_table(spark, base, "corpus_files").select("file_id", "lang")
    current = current_lines(read_table(spark, base, "text_lines"))
    per_file = frequencies(tokens(current, "word", keep=FILE), "word", FILE)
    per_lang = (
        per_file.join(files, "file_id")
        .groupBy("lang", "word")
        .agg(F.sum("frequency").cast("long").alias("frequency"))
    )
    ranked = rank_items(per_lang, "word", ["lang"])
    return band_rows(ranked, ["lang"]).select("lang", "band", "rank", "word", "frequency")


def band_overlap_per_file(spark: SparkSession, base: str) -> DataFrame:
    """file_id, distinct_words, rank, word, frequency, popular, common, rare of words in two or three bands of their file.

    Bands overlap in files with few distinct words only, so small reports are
    read with care: a word may be counted in several of their tables.
    """
    prof = _profile(spark, base)
    registered = prof.word_freq.join(prof.files.select("file_id"), "file_id", "left_semi")
    ranked = rank_items(registered, "word", FILE)
    cut = with_thresholds(ranked)
    bands = {name: F.col("rank").between(*bounds) for name, bounds in band_bounds().items()}
    in_bands = sum((inside.cast("int") for inside in bands.values()), F.lit(0))
    return cut.where(in_bands >= 2).select("file_id", F.col("n").cast("long").alias("distinct_words"), "rank", "word", "frequency", *[b.alias(n) for n, b in bands.items()])
