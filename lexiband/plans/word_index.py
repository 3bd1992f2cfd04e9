"""An index from words to the lines and positions where they stand.

The index is a Parquet table in order of word, file and line, dealt to files by
ranges. A common word takes up several files, and a rare one a small part of one.
Beside it lies a table with every file's first and last word, so that a lookup
opens only files that can hold the word, and of these only the row groups whose
statistics do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.operators.lines import current_lines
from lexiband.operators.tokens import tokens
from lexiband.sources.scratch import materialize, new_scratch_dir
from lexiband.sources.tables import read_table

ORDER = ("word", "file_id", "line_no")
SCHEMA = "word string, file_id long, line_no long, positions array<long>"
ROW_GROUP_BYTES = 8 * 1024 * 1024


def write_index(lines: DataFrame, folder: str, parts: int | None = None) -> DataFrame:
    """Index the words of ``lines`` (file_id, line_no, text) in a new ``folder``; returns the index.

    ``parts`` sets the number of files; without it Spark chooses by size.
    """
    spark = lines.sparkSession
    words = tokens(lines, "word", keep=("file_id", "line_no"), with_pos=True)
    # A line's positions are gathered before the shuffle by range, which reads its input twice.
    postings = materialize(words.groupBy(*ORDER).agg(F.sort_array(F.collect_list("pos")).alias("positions")), "postings")
    ranged = postings.repartitionByRange(parts, *ORDER) if parts else postings.repartitionByRange(*ORDER)
    ranged.sortWithinPartitions(*ORDER).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{folder}/words")
    index = spark.read.schema(SCHEMA).parquet(f"{folder}/words")
    ranges = index.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.min("word").alias("first"), F.max("word").alias("last"))
    ranges.write.parquet(f"{folder}/ranges")
    return index


def look_up(spark: SparkSession, folder: str, word: str) -> DataFrame:
    """The entries of one word: word, file_id, line_no, positions."""
    ranges = spark.read.schema("path string, first string, last string").parquet(f"{folder}/ranges")
    # Files follow one another in the order of words, so few have this one between their first and last.
    paths = [r.path for r in ranges.where((F.col("first") <= word) & (F.col("last") >= word)).select("path").collect()]
    if not paths:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(*paths).where(F.col("word") == word)


def build_word_index(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Index the current lines of all live files."""
    live = read_table(spark, base, "corpus_files").where("deleted_at is null").select("file_id")
    lines = current_lines(read_table(spark, base, "text_lines")).join(live, "file_id", "left_semi")
    return write_index(lines, folder or new_scratch_dir(spark, "word-index"))
