"""Table upkeep: current lines, file summaries, withdrawals and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.operators.lines import current_lines, line_versions
from lexiband.operators.profile import corpus_counts, frequency_tables
from lexiband.operators.versions import merge_reads, with_versions
from lexiband.sources.tables import TABLES, read_table
from lexiband.streaming.batches import read_batches, write_batch


def merge_line_versions(spark: SparkSession, base: str) -> DataFrame:
    """file_id, line_no, line_id, text, read_at, versions: latest read of each line."""
    return line_versions(read_table(spark, base, "text_lines"), "current", count_versions=True)


def merge_batches(batches: list[DataFrame], table: DataFrame | None = None) -> DataFrame:
    """Upsert raw-read batches one after another into a current-lines table.

    Callers that run many merges should write (or checkpoint) the table
    between batches to cut the lineage.
    """
    for batch in batches:
        table = merge_reads(table, batch)
    return with_versions(table)


def withdraw_deleted_reports(spark: SparkSession, base: str) -> DataFrame:
    """file_id, report_name, deleted_at of every withdrawn file."""
    files = read_table(spark, base, "corpus_files")
    return files.where(F.col("deleted_at").isNotNull()).select(
        "file_id", F.concat(F.lit("output-"), F.col("file_name")).alias("report_name"), "deleted_at"
    )


def quarantine(lines: DataFrame, files: DataFrame) -> DataFrame:
    """line_id, file_id, reason for every line read that cannot be profiled.

    The file status is looked up per distinct file of the reads, then joined
    back by file_id; copies of a read collapse in the final aggregate.
    """
    status = files.select("file_id", F.col("deleted_at").isNotNull().alias("_withdrawn"))
    checked = lines.select("line_id", "file_id", F.col("text").isNull().alias("_null")).join(status, "file_id", "left")
    reason = (
        F.when(F.col("_withdrawn").isNull(), "unknown_file")
        .when(F.col("_withdrawn"), "withdrawn_file")
        .when(F.col("_null"), "null_text")
    )
    bad = checked.select("line_id", "file_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    return bad.groupBy("line_id").agg(F.first("file_id").alias("file_id"), F.first("reason").alias("reason"))


def quarantine_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Line reads of unknown or withdrawn files, or with null text."""
    return quarantine(read_table(spark, base, "text_lines"), read_table(spark, base, "corpus_files"))


def file_summaries(current: DataFrame, files: DataFrame) -> DataFrame:
    """file_id, total_words, distinct_words, distinct_letters, last_read_at of live files with lines."""
    words, letters = frequency_tables(current, ["file_id"])
    counts = corpus_counts(words, letters, ["file_id"])
    last = current.groupBy("file_id").agg(F.max("read_at").alias("last_read_at"))
    live = files.where(F.col("deleted_at").isNull()).select("file_id")
    out = live.join(last, "file_id").join(counts, "file_id", "left")
    return out.select(
        "file_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("total_words", "distinct_words", "distinct_letters")],
        "last_read_at",
    )


def update_file_summaries(
    spark: SparkSession,
    batches,
    files: DataFrame,
    state_dir: str,
    buckets: int = 64,
) -> DataFrame:
    """Keep a per-file summary table current while batches of raw reads arrive.

    Every batch is appended to a read log under ``state_dir/reads``,
    partitioned by a hash bucket of file_id. Only the files the batch touches
    are recomputed, from the log partitions that hold them (partition
    pruning), and their fresh rows are stored as partition ``batch=<i>`` of
    ``state_dir/summary``; nothing already stored is rewritten. The table is
    each live file's row from its latest batch (rows of withdrawn files are
    left out). Appending a batch twice changes nothing, because current
    lines ignore repeats, and the result equals a rebuild from all reads,
    whatever the batching.
    """
    reads_dir, summary_dir = f"{state_dir}/reads", f"{state_dir}/summary"
    # Batches of earlier calls keep their numbers.
    last = read_batches(spark, summary_dir, "file_id long, batch long").agg(F.max("batch")).first()[0]
    first = 0 if last is None else last + 1
    for i, batch in enumerate(batches, first):
        keyed = batch.select("*", F.pmod(F.xxhash64("file_id"), F.lit(buckets)).alias("bucket"))
        keyed.write.mode("append").partitionBy("bucket").parquet(reads_dir)
        touched_buckets = [r.bucket for r in keyed.select("bucket").distinct().collect()]  # at most `buckets`
        touched = batch.select("file_id").distinct()
        log = spark.read.schema(f"{TABLES['text_lines']}, bucket int").parquet(reads_dir)
        log = log.where(F.col("bucket").isin(touched_buckets)).drop("bucket")
        fresh = file_summaries(current_lines(log.join(touched, "file_id", "left_semi")), files)
        write_batch(fresh, summary_dir, i)
    return current_summaries(spark, summary_dir, files)


def current_summaries(spark: SparkSession, summary_dir: str, files: DataFrame) -> DataFrame:
    """Each live file's summary row from the latest batch that touched it."""
    schema = "file_id long, total_words long, distinct_words long, distinct_letters long, last_read_at timestamp_ntz, batch long"
    stored = read_batches(spark, summary_dir, schema)
    latest = stored.groupBy("file_id").agg(F.max_by(F.struct(*[c for c in SUMMARY_FIELDS]), F.col("batch")).alias("s"))
    live = files.where(F.col("deleted_at").isNull()).select("file_id")
    return latest.join(live, "file_id", "left_semi").select("file_id", *[f"s.{c}" for c in SUMMARY_FIELDS])


SUMMARY_FIELDS = ("total_words", "distinct_words", "distinct_letters", "last_read_at")
