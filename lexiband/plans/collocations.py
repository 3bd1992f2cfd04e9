"""Words that go together: neighbouring word pairs and how much more often they meet than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.functions.text import word_array
from lexiband.operators.lines import current_lines
from lexiband.sources.scratch import materialize
from lexiband.sources.tables import read_table

# A word is common if it makes up at least this share of all pairs, so there are at most so many.
COMMON_WORDS = 1000


def pair_frequencies(lines: DataFrame, text: str = "text") -> DataFrame:
    """first_word, second_word, frequency of all neighbouring words within a line."""
    words = word_array(text)
    # One word fewer than the line has: the last word begins no pair.
    pairs = lines.select(F.explode(F.arrays_zip(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)))).alias("pair"))
    return pairs.toDF("pair").select(F.col("pair.0").alias("first_word"), F.col("pair.1").alias("second_word")).groupBy("first_word", "second_word").agg(
        F.count(F.lit(1)).alias("frequency")
    )


def with_word_total(pairs: DataFrame, word: str, name: str, total: int, common_words: int = COMMON_WORDS) -> DataFrame:
    """``pairs`` with the summed frequency of all pairs that have the same ``word``.

    A common word has a large share of the pairs, which would all meet in one
    task. The totals of common words are few by definition, so they are
    broadcast, and only pairs of other words are shuffled.
    """
    totals = pairs.groupBy(word).agg(F.sum("frequency").alias(name))
    is_common = F.col(name) * common_words >= total
    marked = pairs.join(F.broadcast(totals.where(is_common)), word, "left")
    others = marked.where(F.col(name).isNull()).drop(name).join(totals.where(~is_common), word)
    return marked.where(F.col(name).isNotNull()).unionByName(others)


def word_pairs(lines: DataFrame, common_words: int = COMMON_WORDS) -> DataFrame:
    """first_word, second_word, frequency, lift; lift is 1 for words that meet as often as by chance."""
    pairs = materialize(pair_frequencies(lines), "word-pairs")
    total = pairs.agg(F.sum("frequency")).first()[0] or 0
    both = with_word_total(with_word_total(pairs, "first_word", "_first", total, common_words), "second_word", "_second", total, common_words)
    lift = F.col("frequency") * F.lit(float(total)) / (F.col("_first").cast("double") * F.col("_second"))
    return both.select("first_word", "second_word", "frequency", lift.alias("lift"))


def word_collocations(spark: SparkSession, base: str) -> DataFrame:
    """All neighbouring word pairs of the current lines."""
    return word_pairs(current_lines(read_table(spark, base, "text_lines")))
