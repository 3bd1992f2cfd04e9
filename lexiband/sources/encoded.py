"""Text files in several encodings, read as lines that are traceable to their bytes.

Spark's text source cuts a file's raw bytes at every byte 10, in as many splits
as the file has blocks. Sizes alone then give each piece's place in the file: the
sum over the splits before it, and over the pieces before it in its own split. In
UTF-16 the byte 10 is also half of other characters, so there a line only starts
where an aligned line feed ended, and pieces between are joined again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiband.sources.scratch import materialize

SPLIT = ["file_id", "split"]


def charset(encoding: Column) -> Column:
    """``latin1``, ``utf16`` or ``utf8`` for a declared encoding; case and hyphens don't count, and all others are UTF-8."""
    name = F.replace(F.lower(encoding), F.lit("-"), F.lit(""))
    return F.when(name.isin("latin1", "utf16"), name).otherwise("utf8")


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """(file_id, split, size, id, bytes): what lies between the bytes 10 of every file, in the order of ``id``."""
    # With a given separator, carriage returns end no lines.
    raw = spark.read.option("lineSep", "\n").text(folder)
    file_id = F.regexp_extract("_metadata.file_name", r"^(\d+)", 1).try_cast("long")
    place = [file_id.alias("file_id"), F.col("_metadata.file_block_start").alias("split"), F.col("_metadata.file_size").alias("size")]
    return raw.select(*place, F.monotonically_increasing_id().alias("id"), F.col("value").cast("binary").alias("bytes"))


def _placed(pieces: DataFrame) -> DataFrame:
    """(file_id, split, size, start, bytes): the pieces with the position of their first byte."""
    length = F.octet_length("bytes") + 1
    sums = pieces.groupBy(*SPLIT, "size").agg(F.sum(length).alias("sum"))
    file = Window.partitionBy("file_id")
    earlier = F.coalesce(F.sum("sum").over(file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The text source leaves out the three bytes of a U+FEFF that a file starts with; here they are text.
    mark = F.when(F.col("size") - F.sum("sum").over(file) > 1, 3).otherwise(0)
    splits = sums.select(*SPLIT, earlier.alias("earlier"), mark.alias("mark"))
    own = F.coalesce(F.sum(length).over(Window.partitionBy(*SPLIT).orderBy("id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = pieces.select("*", own.alias("own")).join(splits, SPLIT).withColumn("start", F.col("earlier") + F.col("own"))
    first = (F.col("start") == 0) & (F.col("mark") > 0)
    start = F.when(F.col("start") == 0, 0).otherwise(F.col("start") + F.col("mark"))
    return placed.select(*SPLIT, "size", start.alias("start"), F.when(first, F.concat(F.unhex(F.lit("EFBBBF")), "bytes")).otherwise(F.col("bytes")).alias("bytes"))


def read_encoded_files(spark: SparkSession, folder: str, encodings: DataFrame) -> DataFrame:
    """file_id, pos, byte_offset, text: every line of the files in ``folder``.

    A file's name starts with its id, and ``encodings`` (file_id, encoding) tells
    how it is encoded. Only line feeds end lines; ``pos`` counts them from 1, and
    ``byte_offset`` is where a line's first byte stands, from 0. UTF-16 is little
    endian, after a byte order mark or without one. Bytes that are no text in the
    file's encoding become U+FFFD.
    """

    @F.pandas_udf("string")
    def from_utf16(lines: pd.Series) -> pd.Series:
        return lines.map(lambda b: b.decode("utf-16-le", "replace"))

    known = encodings.select("file_id", charset(F.col("encoding")).alias("charset"))
    placed = _placed(materialize(_pieces(spark, folder), "pieces")).join(known, "file_id", "left")
    wide = F.coalesce(F.col("charset") == "utf16", F.lit(False))
    after_feed = (F.col("start") % 2 == 1) & (F.hex(F.substring("bytes", 1, 1)) == "00")
    placed = materialize(placed.select("*", wide.alias("wide"), (~wide | (F.col("start") == 0) | after_feed).alias("opens")), "placed")

    opened = placed.groupBy(*SPLIT).agg(F.count_if("opens").alias("lines"))
    before = Window.partitionBy("file_id").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    opened = opened.select(*SPLIT, F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before"))
    so_far = F.count_if("opens").over(Window.partitionBy(*SPLIT).orderBy("start"))
    numbered = placed.withColumn("so_far", so_far).join(opened, SPLIT).withColumn("pos", F.col("so_far") + F.col("before"))

    text = F.when(F.col("charset") == "latin1", F.decode("bytes", "ISO-8859-1")).otherwise(F.make_valid_utf8(F.col("bytes").cast("string")))
    narrow = numbered.where(~F.col("wide")).select("file_id", "pos", F.col("start").alias("byte_offset"), text.alias("text"))

    lines = numbered.where("wide").groupBy("file_id", "pos", "size").agg(F.array_sort(F.collect_list(F.struct("start", F.hex("bytes").alias("bytes")))).alias("pieces"))
    start, joined = F.col("pieces")[0]["start"], F.array_join("pieces.bytes", "0A")
    # A line feed's second byte, or the mark at the start of the file, comes before the text.
    lead = F.when(start > 0, 1).when(joined.startswith("FFFE"), 2).otherwise(0)
    lines = lines.select("file_id", "pos", "size", (start + lead).alias("byte_offset"), F.unhex(F.substring(joined, 2 * lead + 1, F.length(joined))).alias("bytes"))
    lines = lines.where("byte_offset < size").select("file_id", "pos", "byte_offset", from_utf16("bytes").alias("text"))
    return narrow.unionByName(lines)
