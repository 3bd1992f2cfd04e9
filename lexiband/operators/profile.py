"""Per-corpus profiles: totals, thresholds and band rows of words and letters.

A corpus is the set of lines sharing the values of the ``by`` keys (for
example one file, one collection or one month). Both item kinds go through
the same path: tokenise, count, rank, cut into bands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiband.functions.text import word_array
from lexiband.functions.thresholds import threshold_columns
from lexiband.operators.bands import band_rows
from lexiband.operators.counts import frequencies, item_frequencies
from lexiband.operators.keys import join_on, zero_if_null
from lexiband.operators.ranking import rank_items
from lexiband.sources.scratch import materialize

SUMMARY_COLUMNS = (
    "total_words",
    "distinct_words",
    "word_popular_max",
    "word_common_min",
    "word_common_max",
    "word_rare_min",
    "distinct_letters",
    "letter_popular_max",
    "letter_common_min",
    "letter_common_max",
    "letter_rare_min",
)


def frequency_tables(lines: DataFrame, by: Sequence[str] = (), text: str = "text") -> tuple[DataFrame, DataFrame]:
    """(word frequencies, letter frequencies) per corpus."""
    return item_frequencies(lines, "word", by, text), item_frequencies(lines, "letter", by, text)


def materialized_frequency_tables(lines: DataFrame, by: Sequence[str] = (), text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Both frequency tables written once and read back.

    The lines are taken apart once, into runs of letters. Words are the runs of
    two letters or more, and letters are counted over the distinct runs of a corpus.
    """
    runs = lines.select(*by, F.explode(word_array(text, min_length=1)).alias("word"))
    runs = materialize(frequencies(runs, "word", by), "letter-runs")
    letters = runs.select(*by, F.explode(F.split("word", "")).alias("letter"), "frequency")
    letters = letters.groupBy(*by, "letter").agg(F.sum("frequency").alias("frequency"))
    return runs.where(F.length("word") > 1), materialize(letters, "letter-frequencies")


def corpus_counts(word_freq: DataFrame, letter_freq: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """by, total_words, distinct_words, distinct_letters for corpora with items."""
    words = word_freq.groupBy(*by).agg(
        F.sum("frequency").cast("long").alias("total_words"),
        F.count(F.lit(1)).cast("long").alias("distinct_words"),
    )
    letters = letter_freq.groupBy(*by).agg(F.count(F.lit(1)).cast("long").alias("distinct_letters"))
    if not by:
        # Global aggregates: one row each, even for empty input.
        return words.select(
            *zero_if_null("total_words", "distinct_words"),
            F.coalesce(letters.scalar(), F.lit(0)).cast("long").alias("distinct_letters"),
        )
    both = join_on(letters, words, by, "full")
    return both.select(*by, *zero_if_null("total_words", "distinct_words", "distinct_letters"))


def summarize(counts: DataFrame, by: Sequence[str] = (), corpora: DataFrame | None = None, widths: dict | None = None) -> DataFrame:
    """Totals plus the eight cut-offs, one row per corpus.

    With ``corpora`` (a table of corpus keys, possibly with more columns),
    every corpus gets a row, with zeros where it has no lines or words, and
    counts of corpora outside it are dropped.
    """
    if corpora is not None:
        counts = join_on(corpora, counts, by, "left")
        extra = [c for c in corpora.columns if c not in by]
    else:
        extra = []
    counts = counts.select(*by, *extra, *zero_if_null("total_words", "distinct_words", "distinct_letters"))
    widths = widths or {}
    return counts.select(
        *by,
        *extra,
        "total_words",
        "distinct_words",
        *threshold_columns("distinct_words", prefix="word_", **widths),
        "distinct_letters",
        *threshold_columns("distinct_letters", prefix="letter_", **widths),
    )


def ranked_tables(
    word_freq: DataFrame, letter_freq: DataFrame, by: Sequence[str] = (), materialized_input: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(ranked words, ranked letters): by, rank, item, frequency, n."""
    return (
        rank_items(word_freq, "word", by, materialized_input=materialized_input),
        rank_items(letter_freq, "letter", by),
    )


def all_band_rows(
    ranked_words: DataFrame,
    ranked_letters: DataFrame,
    by: Sequence[str] = (),
    thresholds_ready: bool = False,
    **widths,
) -> DataFrame:
    """by, kind, band, rank, item, frequency: one row per band membership."""
    parts = []
    for kind, ranked in (("word", ranked_words), ("letter", ranked_letters)):
        rows = band_rows(ranked, by, thresholds_ready=thresholds_ready, **widths)
        extra = [c for c in rows.columns if c not in (*by, "band", "rank", kind, "frequency")]
        parts.append(
            rows.select(
                *by,
                *extra,
                F.lit(kind).alias("kind"),
                "band",
                "rank",
                F.col(kind).alias("item"),
                "frequency",
            )
        )
    return parts[0].unionByName(parts[1])
