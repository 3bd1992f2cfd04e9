"""The profile of the whole ``text_lines`` table taken as one corpus.

All results use the current version of every line (see
``lexiband.operators.lines``), including lines of unknown or withdrawn files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.functions.thresholds import threshold_columns
from lexiband.operators.bands import band
from lexiband.operators.counts import frequencies, totals
from lexiband.operators.lines import current_lines
from lexiband.operators.ranking import ordered, rank_items
from lexiband.operators.tokens import normalize, tokens
from lexiband.sources.tables import read_table


def current_text(spark: SparkSession, base: str) -> DataFrame:
    """Current lines of ``text_lines``: file_id, line_no, line_id, text, read_at."""
    return current_lines(read_table(spark, base, "text_lines"))


def normalized_lines(spark: SparkSession, base: str) -> DataFrame:
    """file_id, line_no, clean_text for every current line."""
    return normalize(current_text(spark, base), keep=("file_id", "line_no"))


def word_occurrences(spark: SparkSession, base: str) -> DataFrame:
    """file_id, line_no, pos, word: one row per word occurrence."""
    return tokens(current_text(spark, base), "word", keep=("file_id", "line_no"), with_pos=True)


def letter_occurrences(spark: SparkSession, base: str) -> DataFrame:
    """file_id, line_no, pos, letter: one row per letter occurrence."""
    return tokens(current_text(spark, base), "letter", keep=("file_id", "line_no"), with_pos=True)


def table_frequencies(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """item, frequency of one kind ('word' or 'letter') over all current lines."""
    return frequencies(tokens(current_text(spark, base), kind), kind)


def word_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """word, frequency over all current lines."""
    return table_frequencies(spark, base, "word")


def letter_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """letter, frequency over all current lines (at most 26 rows)."""
    return table_frequencies(spark, base, "letter")


def frequency_order(spark: SparkSession, base: str) -> DataFrame:
    """word, frequency sorted by frequency descending, then word (a range-partitioned sort)."""
    return ordered(word_frequencies(spark, base), "word")


def total_words(spark: SparkSession, base: str) -> DataFrame:
    """One row: total_words."""
    return totals(word_frequencies(spark, base), "word").select("total_words")


def distinct_words(spark: SparkSession, base: str) -> DataFrame:
    """One row: distinct_words (exact)."""
    return totals(word_frequencies(spark, base), "word").select("distinct_words")


def distinct_letters(spark: SparkSession, base: str) -> DataFrame:
    """One row: distinct_letters."""
    return totals(letter_frequencies(spark, base), "letter").select("distinct_letters")


def ranked(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """rank, item, frequency, n over the whole table."""
    return rank_items(table_frequencies(spark, base, kind), kind)


def word_ranks(spark: SparkSession, base: str) -> DataFrame:
    """rank, word, frequency: words numbered 1..N, ties by word."""
    return ranked(spark, base, "word").select("rank", "word", "frequency")


def letter_ranks(spark: SparkSession, base: str) -> DataFrame:
    """rank, letter, frequency: letters numbered 1..N, ties by letter."""
    return ranked(spark, base, "letter").select("rank", "letter", "frequency")


def table_thresholds(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """One row: n and the four cut-offs for one kind of item."""
    counts = totals(table_frequencies(spark, base, kind), kind)
    return counts.select(F.col(f"distinct_{kind}s").alias("n")).select("n", *threshold_columns("n"))


def word_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """One row: n (distinct words) and the four word cut-offs."""
    return table_thresholds(spark, base, "word")


def letter_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """One row: n (distinct letters) and the four letter cut-offs."""
    return table_thresholds(spark, base, "letter")


def table_band(spark: SparkSession, base: str, kind: str, name: str) -> DataFrame:
    """rank, item, frequency of one band of one kind over the whole table."""
    return band(ranked(spark, base, kind), name).select("rank", kind, "frequency")


def popular_words(spark: SparkSession, base: str) -> DataFrame:
    """rank, word, frequency of ranks 1..popular_max."""
    return table_band(spark, base, "word", "popular")


def common_words(spark: SparkSession, base: str) -> DataFrame:
    """rank, word, frequency of ranks common_min..common_max."""
    return table_band(spark, base, "word", "common")


def rare_words(spark: SparkSession, base: str) -> DataFrame:
    """rank, word, frequency of ranks rare_min..N."""
    return table_band(spark, base, "word", "rare")


def popular_letters(spark: SparkSession, base: str) -> DataFrame:
    """rank, letter, frequency of letter ranks 1..popular_max."""
    return table_band(spark, base, "letter", "popular")


def common_letters(spark: SparkSession, base: str) -> DataFrame:
    """rank, letter, frequency of letter ranks common_min..common_max."""
    return table_band(spark, base, "letter", "common")


def rare_letters(spark: SparkSession, base: str) -> DataFrame:
    """rank, letter, frequency of letter ranks rare_min..N."""
    return table_band(spark, base, "letter", "rare")
