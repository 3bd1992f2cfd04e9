"""Past results: the totals of a file as its text stood when a profile was requested.

A request sees, of every line, the latest read up to its own time. Nothing is
copied for each request. Between two requests for a file, the exact time of a
read doesn't matter, so every read counts from the first request that can see it
to the first that sees a later read of the same line. What words and letters each
request sees more or less often than the one before then follows from sums of
these changes, and so do the distinct ones: a word appears when its count rises
from nothing, and is gone when it falls back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiband.operators.tokens import tokens
from lexiband.plans.requests import validated_requests
from lexiband.sources.scratch import materialize
from lexiband.sources.tables import read_table


def next_moments(times: DataFrame, moments: DataFrame) -> DataFrame:
    """file_id, at, seen_at for distinct ``times`` (file_id, at): the file's first of ``moments`` (file_id, moment) that isn't earlier, or null.

    The search takes two steps, within a day and over days, so that no task
    gets all the times of a large file.
    """
    day = F.to_date("at").alias("day")
    asked = moments.select("file_id", F.col("moment").alias("at"), F.col("moment"))
    both = times.select("file_id", "at", F.lit(None).cast("timestamp_ntz").alias("moment")).unionByName(asked).select("*", day)
    within = Window.partitionBy("file_id", "day").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    found = both.select("file_id", "at", "day", "moment", F.min("moment").over(within).alias("same_day"))
    days = both.groupBy("file_id", "day").agg(F.min("moment").alias("first"))
    later = Window.partitionBy("file_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = days.select("file_id", "day", F.min("first").over(later).alias("later_day"))
    joined = found.where("moment is null").join(days, ["file_id", "day"])
    return joined.select("file_id", "at", F.coalesce("same_day", "later_day").alias("seen_at"))


def visible_reads(lines: DataFrame, moments: DataFrame) -> DataFrame:
    """file_id, text, seen_from, seen_until: the reads that one of ``moments`` (file_id, moment) can see, and from which to before which."""
    reads = lines.join(moments.select("file_id").distinct(), "file_id", "left_semi")
    order = Window.partitionBy("file_id", "line_no").orderBy("read_at", "line_id")
    # Rows equal in line_id are copies, so the later copy replaces the earlier one at once.
    versions = materialize(reads.select("file_id", "text", "read_at", F.lead("read_at").over(order).alias("until")), "versions")
    times = versions.select("file_id", F.explode(F.array("read_at", "until")).alias("at")).where("at is not null").distinct()
    seen = materialize(next_moments(times, moments), "moments")
    start, end = seen.toDF("file_id", "read_at", "seen_from"), seen.toDF("file_id", "until", "seen_until")
    joined = versions.where("until is null or until > read_at").join(start, ["file_id", "read_at"]).join(end, ["file_id", "until"], "left")
    return joined.where("seen_from is not null and not (seen_from <=> seen_until)").select("file_id", "text", "seen_from", "seen_until")


def totals_at(lines: DataFrame, moments: DataFrame) -> DataFrame:
    """file_id, moment, total_words, distinct_words, distinct_letters for distinct ``moments`` (file_id, moment)."""
    visible = materialize(visible_reads(lines, moments), "visible")
    keep = ("file_id", "seen_from", "seen_until")
    items = [tokens(visible, k, keep=keep).select(*keep, F.lit(k).alias("kind"), F.col(k).alias("item")) for k in ("word", "letter")]
    counts = items[0].unionByName(items[1]).groupBy(*keep, "kind", "item").agg(F.count(F.lit(1)).alias("n"))
    ends = F.array(F.struct(F.col("seen_from").alias("moment"), F.col("n").alias("change")), F.struct(F.col("seen_until").alias("moment"), (-F.col("n")).alias("change")))
    changes = counts.select("file_id", "kind", "item", F.explode(ends).alias("e")).where("e.moment is not null")
    changes = changes.groupBy("file_id", "kind", "item", "e.moment").agg(F.sum("e.change").alias("change")).where("change <> 0")
    so_far = Window.partitionBy("file_id", "kind", "item").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = changes.select("*", F.sum("change").over(so_far).alias("n"))
    appeared = (F.col("n") > 0).cast("int") - (F.col("n") > F.col("change")).cast("int")
    steps = after.groupBy("file_id", "moment").agg(
        F.sum(F.when(F.col("kind") == "word", F.col("change"))).alias("total_words"),
        F.sum(F.when(F.col("kind") == "word", appeared)).alias("distinct_words"),
        F.sum(F.when(F.col("kind") == "letter", appeared)).alias("distinct_letters"),
    )
    names = ("total_words", "distinct_words", "distinct_letters")
    # One row per moment of a file.
    all_so_far = Window.partitionBy("file_id").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = moments.join(steps, ["file_id", "moment"], "left")
    return joined.select("file_id", "moment", *[F.coalesce(F.sum(c).over(all_so_far), F.lit(0)).cast("long").alias(c) for c in names])


def replay_requests_as_submitted(spark: SparkSession, base: str) -> DataFrame:
    """request_id, file_id and the file's totals at the time of each valid request."""
    valid = validated_requests(spark, base).where("valid").select("request_id", "file_id", F.col("submitted_at").alias("moment"))
    valid = materialize(valid, "valid-requests")
    totals = totals_at(read_table(spark, base, "text_lines"), valid.select("file_id", "moment").distinct())
    return valid.join(totals, ["file_id", "moment"]).select("request_id", "file_id", "total_words", "distinct_words", "distinct_letters")
