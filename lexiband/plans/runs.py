"""Jobs over the run log: attempt summaries, restarts, failures, stale profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.operators import runs
from lexiband.plans.requests import validated_requests
from lexiband.sources.tables import read_table


def run_attempt_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per request with events: attempts, failures, final state and run time."""
    return runs.attempt_summary(read_table(spark, base, "run_log"))


def restart_stopped_runs(spark: SparkSession, base: str) -> DataFrame:
    """Requests to resubmit, with the attempt number to run next."""
    return runs.stopped_runs(read_table(spark, base, "profile_requests"), read_table(spark, base, "run_log"))


def failure_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Failed attempts counted by the first line of their message."""
    return runs.failure_reasons(read_table(spark, base, "run_log"))


def refresh_stale_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Live files read after their last successful profile, or never profiled."""
    requests = validated_requests(spark, base).where(F.col("file_id").isNotNull()).select("request_id", "file_id")
    log = read_table(spark, base, "run_log")
    profiled = (
        log.where(F.col("status") == "succeeded")
        .groupBy("request_id")
        .agg(F.max("event_at").alias("done_at"))
        .join(requests, "request_id")
        .groupBy("file_id")
        .agg(F.max("done_at").alias("last_profiled_at"))
    )
    read = read_table(spark, base, "text_lines").groupBy("file_id").agg(F.max("read_at").alias("last_read_at"))
    live = read_table(spark, base, "corpus_files").where(F.col("deleted_at").isNull()).select("file_id")
    out = live.join(read, "file_id").join(profiled, "file_id", "left")
    stale = F.col("last_profiled_at").isNull() | (F.col("last_profiled_at") < F.col("last_read_at"))
    return out.where(stale).select("file_id", "last_profiled_at", "last_read_at")
