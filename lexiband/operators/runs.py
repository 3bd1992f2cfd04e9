"""Run-log analytics: attempts, outcomes, failures and restarts.

Exact repeated events share their ``log_id``. The per-attempt aggregates used
here (flags and extremes) are unchanged by repeats, so no
de-duplicating shuffle is needed before them; only plain counts of events
count distinct ``log_id`` values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiband.functions.times import seconds_between


def attempts(run_log: DataFrame) -> DataFrame:
    """One row per (request_id, attempt) with its outcome and times."""
    status = F.col("status")
    return run_log.groupBy("request_id", "attempt").agg(
        F.max(status == "succeeded").alias("succeeded"),
        F.max(status == "failed").alias("failed"),
        F.min(F.when(status == "succeeded", F.col("event_at"))).alias("succeeded_at"),
        F.min("event_at").alias("first_event_at"),
        F.max("event_at").alias("last_event_at"),
    )


def outcome(succeeded: F.Column, failed: F.Column) -> F.Column:
    return F.when(succeeded, "succeeded").when(failed, "failed").otherwise("started")


def attempt_summary(run_log: DataFrame) -> DataFrame:
    """Per request: attempts, failures, final_status, event span, run_seconds."""
    per_attempt = attempts(run_log)
    last = F.max_by(F.struct("attempt", "succeeded", "failed", "succeeded_at"), F.col("attempt"))
    per_request = per_attempt.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count(F.when(F.col("failed"), 1)).cast("long").alias("failures"),
        last.alias("_last"),
        F.min("first_event_at").alias("first_event_at"),
        F.max("last_event_at").alias("last_event_at"),
    )
    # The latest start of the last attempt no later than its first success:
    # its start events meet the success time in a join, then a plain max.
    done = per_request.where(F.col("_last.succeeded_at").isNotNull()).select(
        "request_id", F.col("_last.attempt").alias("attempt"), F.col("_last.succeeded_at").alias("_done")
    )
    starts = run_log.where(F.col("status") == "started").select("request_id", "attempt", F.col("event_at").alias("_start"))
    started = (
        starts.join(done, ["request_id", "attempt"])
        .where(F.col("_start") <= F.col("_done"))
        .groupBy("request_id")
        .agg(F.max("_start").alias("_started"))
    )
    out = per_request.join(started, "request_id", "left")
    done_at = F.col("_last.succeeded_at")
    return out.select(
        "request_id",
        "attempts",
        "failures",
        outcome(F.col("_last.succeeded"), F.col("_last.failed")).alias("final_status"),
        "first_event_at",
        "last_event_at",
        F.when(done_at.isNotNull(), seconds_between(done_at, F.col("_started"))).cast("double").alias("run_seconds"),
    )


def current_status(run_log: DataFrame) -> DataFrame:
    """Per request: highest attempt, its outcome and its latest event time."""
    per_attempt = attempts(run_log)
    last = per_attempt.groupBy("request_id").agg(
        F.max_by(F.struct("attempt", "succeeded", "failed", "last_event_at"), F.col("attempt")).alias("_a")
    )
    return last.select(
        "request_id",
        F.col("_a.attempt").cast("int").alias("attempt"),
        outcome(F.col("_a.succeeded"), F.col("_a.failed")).alias("status"),
        F.col("_a.last_event_at").alias("updated_at"),
    )


def stopped_runs(requests: DataFrame, run_log: DataFrame) -> DataFrame:
    """Requests whose last attempt did not succeed (or that never ran)."""
    status = current_status(run_log)
    joined = requests.select("request_id").join(status, "request_id", "left")
    return joined.where(F.coalesce(F.col("status") != "succeeded", F.lit(True))).select(
        "request_id",
        F.coalesce(F.col("attempt"), F.lit(0)).cast("int").alias("last_attempt"),
        F.col("status").alias("last_status"),
        F.col("updated_at").alias("stopped_at"),
        (F.coalesce(F.col("attempt"), F.lit(0)) + 1).cast("int").alias("next_attempt"),
    )


def failure_reasons(run_log: DataFrame) -> DataFrame:
    """reason (first message line, trimmed), failures, requests."""
    first_line = F.substring_index(F.col("message"), "\n", 1)
    reason = F.regexp_replace(first_line, r"(?U)^\s+|\s+$", "")
    failed = run_log.where(F.col("status") == "failed").select(reason.alias("reason"), "log_id", "request_id")
    return failed.groupBy("reason").agg(
        F.count_distinct("log_id").cast("long").alias("failures"),
        F.count_distinct("request_id").cast("long").alias("requests"),
    )
