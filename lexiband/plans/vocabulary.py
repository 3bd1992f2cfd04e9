"""Vocabulary and letter statistics over files, months and languages.

Everything starts from per-file frequency tables (one row per file and
item), which partial aggregation keeps far smaller than the token stream;
later groupings re-key those tables rather than the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiband.functions.text import LETTER_PATTERN, WORD_PATTERN, lowered
from lexiband.operators.bands import band_rows
from lexiband.operators.counts import frequencies
from lexiband.operators.lines import current_lines, first_and_current
from lexiband.operators.ranking import rank_items
from lexiband.operators.tokens import tokens
from lexiband.sources.scratch import materialize
from lexiband.sources.tables import read_table

FILE = ["file_id"]
ALPHABET = [chr(c) for c in range(ord("a"), ord("z") + 1)]


def _current(spark: SparkSession, base: str) -> DataFrame:
    return current_lines(read_table(spark, base, "text_lines"))


def _file_freq(current: DataFrame, kind: str = "word") -> DataFrame:
    return frequencies(tokens(current, kind, keep=FILE), kind, FILE)


def _registered(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "corpus_files")


def word_document_frequency(spark: SparkSession, base: str) -> DataFrame:
    """word, files (files containing it), frequency (total occurrences)."""
    per_file = _file_freq(_current(spark, base))
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        F.sum("frequency").cast("long").alias("frequency"),
    )


def word_length_distribution(spark: SparkSession, base: str) -> DataFrame:
    """length, occurrences, distinct_words over the whole table."""
    freq = frequencies(tokens(_current(spark, base), "word"), "word")
    return freq.groupBy(F.length("word").cast("long").alias("length")).agg(
        F.sum("frequency").cast("long").alias("occurrences"),
        F.count(F.lit(1)).cast("long").alias("distinct_words"),
    )


def long_words(spark: SparkSession, base: str, min_length: int = 21) -> DataFrame:
    """word, length, frequency, files for words of at least ``min_length`` letters."""
    current = _current(spark, base)
    long_tokens = current.select("file_id", F.explode(F.regexp_extract_all(lowered("text"), F.lit("[a-z]{%d,}" % min_length), 0)).alias("word"))
    per_file = frequencies(long_tokens, "word", FILE)
    return per_file.groupBy("word").agg(
        F.sum("frequency").cast("long").alias("frequency"),
        F.count(F.lit(1)).cast("long").alias("files"),
    ).select("word", F.length("word").cast("long").alias("length"), "frequency", "files")


def _registered_word_freq(spark: SparkSession, base: str) -> DataFrame:
    per_file = _file_freq(_current(spark, base))
    return per_file.join(_registered(spark, base).select("file_id"), "file_id", "left_semi")


def vocabulary_richness(spark: SparkSession, base: str) -> DataFrame:
    """Per file with words: totals, hapax count, type-token ratio, hapax share."""
    per_file = _registered_word_freq(spark, base)
    stats = per_file.groupBy("file_id").agg(
        F.sum("frequency").cast("long").alias("total_words"),
        F.count(F.lit(1)).cast("long").alias("distinct_words"),
        F.count(F.when(F.col("frequency") == 1, 1)).cast("long").alias("hapax"),
    )
    return stats.select(
        "*",
        (F.col("distinct_words") / F.col("total_words")).alias("type_token_ratio"),
        (F.col("hapax") / F.col("distinct_words")).alias("hapax_share"),
    )


def distinctive_words_per_file(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """file_id, rank, word, score: top words of each file by tf-idf."""
    # Read four times: file totals, file count, document frequencies, scores.
    per_file = materialize(_registered_word_freq(spark, base), "file-word-frequencies")
    totals = per_file.groupBy("file_id").agg(F.sum("frequency").alias("_total"))
    n_files = totals.agg(F.count(F.lit(1))).scalar()
    doc_freq = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    scored = (
        per_file.join(totals, "file_id")
        .join(doc_freq, "word")
        .select(
            "file_id",
            "word",
            ((F.col("frequency") / F.col("_total")) * F.log(n_files / F.col("_df"))).alias("score"),
        )
        .where(F.col("score") > 0)
    )
    order = Window.partitionBy("file_id").orderBy(F.desc("score"), F.asc("word"))
    top = scored.select("*", F.row_number().over(order).cast("long").alias("rank")).where(F.col("rank") <= k)
    return top.select("file_id", "rank", "word", "score")


def popular_word_file_counts(spark: SparkSession, base: str) -> DataFrame:
    """word, files (whose popular band holds it), best_rank."""
    per_file = _registered_word_freq(spark, base)
    popular = band_rows(rank_items(per_file, "word", FILE), FILE).where(F.col("band") == "popular")
    return popular.groupBy("word").agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        F.min("rank").cast("long").alias("best_rank"),
    )


def _month(col: str = "read_at") -> F.Column:
    return F.date_format(F.col(col), "yyyy-MM")


def monthly_popular_words(spark: SparkSession, base: str) -> DataFrame:
    """month, rank, word, frequency: each month's popular word band."""
    current = _current(spark, base).select(_month().alias("month"), "text")
    freq = frequencies(tokens(current, "word", keep=["month"]), "word", ["month"])
    ranked = band_rows(rank_items(freq, "word", ["month"]), ["month"])
    return ranked.where(F.col("band") == "popular").select("month", "rank", "word", "frequency")


def new_words_by_month(spark: SparkSession, base: str) -> DataFrame:
    """month, new_words, vocabulary: vocabulary growth by month of first sight."""
    current = _current(spark, base).select("read_at", "text")
    occ = tokens(current, "word", keep=["read_at"])
    first_seen = occ.groupBy("word").agg(F.min("read_at").alias("first_at"))
    new = first_seen.groupBy(_month("first_at").alias("month")).agg(F.count(F.lit(1)).alias("new_words"))
    months = current.where(lowered("text").rlike(WORD_PATTERN)).select(_month().alias("month")).distinct()
    out = months.join(new, "month", "left").select("month", F.coalesce("new_words", F.lit(0)).cast("long").alias("new_words"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month
    return out.select("month", "new_words", F.sum("new_words").over(running).cast("long").alias("vocabulary"))


def line_version_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per re-read line: first and current ids, words added and removed, changed."""
    lines = read_table(spark, base, "text_lines")
    order = F.struct("read_at", "line_id")
    both = lines.groupBy("file_id", "line_no").agg(
        F.min_by(F.struct("line_id", "text"), order).alias("first"),
        F.max_by(F.struct("line_id", "text"), order).alias("cur"),
        F.count_distinct("line_id").alias("_ids"),
    ).where(F.col("_ids") >= 2)
    words = both.select(
        "file_id",
        "line_no",
        F.explode(
            F.concat(
                F.transform(F.coalesce(F.regexp_extract_all(lowered("first.text"), F.lit(WORD_PATTERN), 0), F.array().cast("array<string>")), lambda w: F.struct(w.alias("w"), F.lit(-1).alias("side"))),
                F.transform(F.coalesce(F.regexp_extract_all(lowered("cur.text"), F.lit(WORD_PATTERN), 0), F.array().cast("array<string>")), lambda w: F.struct(w.alias("w"), F.lit(1).alias("side"))),
            )
        ).alias("t"),
    )
    per_word = words.groupBy("file_id", "line_no", "t.w").agg(
        F.count(F.when(F.col("t.side") == 1, 1)).alias("_cur"),
        F.count(F.when(F.col("t.side") == -1, 1)).alias("_first"),
    )
    diffs = per_word.groupBy("file_id", "line_no").agg(
        F.sum(F.greatest(F.col("_cur") - F.col("_first"), F.lit(0))).cast("long").alias("added"),
        F.sum(F.greatest(F.col("_first") - F.col("_cur"), F.lit(0))).cast("long").alias("removed"),
    )
    out = both.join(diffs, ["file_id", "line_no"], "left")
    return out.select(
        "file_id",
        "line_no",
        F.col("first.line_id").alias("first_line_id"),
        F.col("cur.line_id").alias("current_line_id"),
        F.coalesce("added", F.lit(0)).cast("long").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        (~F.col("first.text").eqNullSafe(F.col("cur.text"))).alias("changed"),
    )


def popular_band_changes(spark: SparkSession, base: str) -> DataFrame:
    """file_id, word, change: words that entered or left a file's popular band.

    Both states (first reads, current reads) are one corpus key apart, so a
    single count and ranking covers them.
    """
    lines = read_table(spark, base, "text_lines")
    files = _registered(spark, base).select("file_id")
    states = first_and_current(lines)
    keys = ["state", "file_id"]
    freq = frequencies(tokens(states, "word", keep=keys), "word", keys).join(files, "file_id", "left_semi")
    popular = band_rows(rank_items(freq, "word", keys), keys).where(F.col("band") == "popular")
    flags = popular.groupBy("file_id", "word").agg(
        F.max(F.col("state") == "first").alias("_before"),
        F.max(F.col("state") == "current").alias("_after"),
    )
    change = F.when(~F.col("_before"), "entered").when(~F.col("_after"), "left")
    return flags.select("file_id", "word", change.alias("change")).where(F.col("change").isNotNull())


def non_letter_characters(spark: SparkSession, base: str) -> DataFrame:
    """ch, code_point, occurrences, lines: every character outside a-z after lower-casing."""
    current = _current(spark, base)
    chars = current.select(
        "file_id", "line_no", F.explode(F.regexp_extract_all(lowered("text"), F.lit("[^a-z]"), 0)).alias("ch")
    )
    per_line = chars.groupBy("file_id", "line_no", "ch").agg(F.count(F.lit(1)).alias("_n"))
    out = per_line.groupBy("ch").agg(
        F.sum("_n").cast("long").alias("occurrences"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )
    return out.select("ch", F.ascii("ch").cast("int").alias("code_point"), "occurrences", "lines")


def line_content_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per registered file: current lines by content class (zeros without lines)."""
    current = _current(spark, base)
    low = lowered("text")
    has_letter = low.rlike(LETTER_PATTERN)
    has_word = low.rlike(WORD_PATTERN)
    counts = current.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("null_lines"),
        F.count(F.when(F.col("text").isNotNull() & ~has_letter, 1)).alias("no_letter_lines"),
        F.count(F.when(has_letter & ~has_word, 1)).alias("letters_only_lines"),
        F.count(F.when(has_word, 1)).alias("word_lines"),
    )
    cols = ["lines", "null_lines", "no_letter_lines", "letters_only_lines", "word_lines"]
    out = _registered(spark, base).select("file_id").join(counts, "file_id", "left")
    return out.select("file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def letter_shares(letter_freq: DataFrame, by: list[str]) -> DataFrame:
    """by, letter, count, letters, share: all 26 letters of every corpus with letters."""
    totals = letter_freq.groupBy(*by).agg(F.sum("frequency").cast("long").alias("letters"))
    grid = totals.select(*by, "letters", F.explode(F.array(*[F.lit(c) for c in ALPHABET])).alias("letter"))
    out = grid.join(letter_freq, [*by, "letter"], "left")
    count = F.coalesce(F.col("frequency"), F.lit(0)).cast("long")
    return out.select(*by, "letter", count.alias("count"), "letters", (count / F.col("letters")).alias("share"))


def registered_letter_freq(spark: SparkSession, base: str) -> DataFrame:
    """file_id, letter, frequency of every registered file."""
    per_file = _file_freq(_current(spark, base), "letter")
    return per_file.join(_registered(spark, base).select("file_id"), "file_id", "left_semi")


def letter_shares_per_file(spark: SparkSession, base: str) -> DataFrame:
    """file_id, letter, count, letters, share for the 26 letters of every file with letters."""
    return letter_shares(registered_letter_freq(spark, base), FILE)


def lang_letter_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """lang, letter, frequency, share: letters of each language label's files."""
    per_file = _file_freq(_current(spark, base), "letter")
    langs = _registered(spark, base).select("file_id", "lang")
    per_lang = per_file.join(langs, "file_id").groupBy("lang", "letter").agg(F.sum("frequency").cast("long").alias("frequency"))
    total = F.sum("frequency").over(Window.partitionBy("lang"))  # at most 26 rows per label
    return per_lang.select("lang", "letter", "frequency", (F.col("frequency") / total).alias("share"))
