"""Operational jobs: run requests, restart stopped runs, refresh, withdraw, quarantine.

These jobs write their results (reports, tables, run-log events) under an
output root they are given. Reports are written with dynamic partition
overwrite, so a job replaces exactly the reports it produces, only when they
are complete, and leaves every other report as it was.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.operators.profile import SUMMARY_COLUMNS
from lexiband.operators.requests import report_path
from lexiband.operators.versions import merge_reads, with_versions
from lexiband.plans.file_profile import FileProfile
from lexiband.plans.maintenance import quarantine
from lexiband.plans.requests import RequestProfiles, validate_profile_requests, validated_requests
from lexiband.plans.runs import refresh_stale_profiles, restart_stopped_runs
from lexiband.sources.scratch import materialize, new_scratch_dir
from lexiband.sources.tables import TABLES, read_table
from lexiband.sources.textfiles import write_reports
from lexiband.streaming.batches import read_batches

RUN_LOG_SCHEMA = TABLES["run_log"]


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def log_events(spark: SparkSession, log_dir: str, requests: DataFrame, status: str, message: Column | str | None = None) -> None:
    """Append one run-log event per (request_id, attempt) row of ``requests``."""
    events = requests.select(
        F.xxhash64("request_id", "attempt", F.lit(status), F.lit(_now().isoformat())).alias("log_id"),
        "request_id",
        F.col("attempt").cast("int").alias("attempt"),
        F.lit(status).alias("status"),
        F.lit(_now()).cast("timestamp_ntz").alias("event_at"),
        (message if isinstance(message, Column) else F.lit(message)).cast("string").alias("message"),
    )
    events.write.mode("append").parquet(log_dir)


def standing_requests(valid: DataFrame) -> DataFrame:
    """request_id of the latest of ``valid`` requests for each path."""
    latest = F.max_by("request_id", F.struct("submitted_at", "request_id"))
    return valid.groupBy("path").agg(latest.alias("request_id")).select("request_id")


def _run(spark: SparkSession, base: str, requests: DataFrame, out_root: str) -> DataFrame:
    """Run the valid ones of ``requests`` (with path and attempt), set the others aside, and log each attempt.

    Returns path, request_id, line_no and line of every report, as they were written.
    """
    requests = materialize(requests, "requests")
    valid = requests.where("valid")
    requests.where("not valid").select("request_id", "file_id", "reason").write.mode("append").parquet(f"{out_root}/quarantine")
    log_dir = f"{out_root}/run_log"
    log_events(spark, log_dir, valid, "started")
    try:
        profiles = RequestProfiles(valid, read_table(spark, base, "text_lines"))
        lines = profiles.per_request(profiles.report()).join(valid.select("request_id", "path"), "request_id")
        lines = materialize(lines.select("path", "request_id", "line_no", "line"), "request-reports")
        # Of requests for the same report the latest one writes it.
        write_reports(lines.join(standing_requests(valid), "request_id", "left_semi"), f"{out_root}/reports", keys=(), name="path")
    except Exception as exc:
        log_events(spark, log_dir, valid, "failed", str(exc))
        raise
    log_events(spark, log_dir, valid, "succeeded")
    return lines


def _with_paths(spark: SparkSession, base: str) -> DataFrame:
    return validated_requests(spark, base).select("*", report_path().alias("path"), F.lit(1).alias("attempt"))


def run_requests(spark: SparkSession, base: str, out_root: str) -> DataFrame:
    """Validate requests, set invalid ones aside, profile the valid ones and log each attempt.

    Writes ``quarantine/`` (invalid requests with their reason),
    ``reports/path=<path>/`` (one report for each path, that of its latest request)
    and appends ``started``, then ``succeeded`` or ``failed`` events to
    ``run_log/``. Returns the report lines per request.
    """
    return _run(spark, base, _with_paths(spark, base), out_root).select("request_id", "line_no", "line")


def publish_reports(spark: SparkSession, base: str, out_root: str) -> DataFrame:
    """Leave at each requested path the whole report of the latest valid request for it: path, request_id, line_no, line.

    Only those requests are run, as all others would be replaced.
    """
    requests = materialize(_with_paths(spark, base), "requests")
    wanted = requests.join(standing_requests(requests.where("valid")), "request_id", "left_semi").unionByName(requests.where("not valid"))
    return _run(spark, base, wanted, out_root)


def rerun_stopped(spark: SparkSession, base: str, out_root: str) -> DataFrame:
    """Resubmit every request whose last attempt did not succeed, as its next attempt; returns the report lines per request.

    The attempt of an invalid request is logged as failed, with the reason.
    """
    todo = restart_stopped_runs(spark, base).select("request_id", F.col("next_attempt").alias("attempt"))
    requests = materialize(_with_paths(spark, base).drop("attempt").join(todo, "request_id"), "requests")
    lines = _run(spark, base, requests, out_root)
    invalid = requests.where("not valid")
    log_events(spark, f"{out_root}/run_log", invalid, "started")
    log_events(spark, f"{out_root}/run_log", invalid, "failed", F.concat(F.lit("invalid request: "), "reason"))
    return lines.select("request_id", "line_no", "line")


def refresh_reports(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Re-profile the stale files and replace only their reports and summary rows."""
    stale = materialize(refresh_stale_profiles(spark, base).select("file_id"), "stale-files")
    files = read_table(spark, base, "corpus_files").join(stale, "file_id", "left_semi")
    # Only these files' lines are read on, not all of them profiled and most dropped.
    lines = read_table(spark, base, "text_lines").join(stale, "file_id", "left_semi")
    profile = FileProfile(lines, files, materialized=True)
    summary = profile.summary(extra=("file_name",))
    report = profile.report(summary=summary)
    named = report.join(summary.select("file_id", F.concat(F.lit("output-"), F.col("file_name")).alias("report")), "file_id")
    write_reports(named, f"{out_dir}/reports")
    return summary.select("file_id", *SUMMARY_COLUMNS)


def withdraw(summary: DataFrame, bands: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Summary and band rows without the files that were withdrawn."""
    gone = files.where(F.col("deleted_at").isNotNull()).select("file_id")
    return summary.join(gone, "file_id", "left_anti"), bands.join(gone, "file_id", "left_anti")


def split_quarantine(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write bad line reads to ``quarantine/`` and the others to ``clean/``; return the bad ones."""
    lines = read_table(spark, base, "text_lines")
    bad = quarantine(lines, read_table(spark, base, "corpus_files"))
    bad.write.parquet(f"{out_dir}/quarantine")
    bad = spark.read.schema(bad.schema).parquet(f"{out_dir}/quarantine")
    lines.join(bad.select("line_id"), "line_id", "left_anti").write.parquet(f"{out_dir}/clean")
    return bad


def upsert_lines(reads: DataFrame, table_dir: str) -> DataFrame:
    """Merge raw reads into the current-lines table in ``table_dir`` and return it.

    Every merge writes the table as a new ``version=<n>``; the latest one counts.
    """
    spark = reads.sparkSession
    schema = merge_reads(None, reads).schema.add("version", "integer")
    stored = read_batches(spark, table_dir, schema)
    last = stored.agg(F.max("version")).first()[0]
    merged = merge_reads(None if last is None else stored.where(F.col("version") == last), reads)
    version = 0 if last is None else last + 1
    merged.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(table_dir)
    return with_versions(read_batches(spark, table_dir, schema).where(F.col("version") == version))


# The jobs over the tables in ``base``. Without an output folder each writes to a new one.


def run_all_requests(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Run every request; returns the report lines per request."""
    return run_requests(spark, base, out_dir or new_scratch_dir(spark, "requests"))


def publish_requested_reports(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the report that stands at each requested path in the end; returns its lines."""
    return publish_reports(spark, base, out_dir or new_scratch_dir(spark, "requests"))


def quarantine_requests(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the invalid requests with their reason to ``quarantine/``; returns the verdict on every request."""
    out_dir = out_dir or new_scratch_dir(spark, "requests")
    checked = validate_profile_requests(spark, base)
    checked.where(~F.col("valid")).select("request_id", "file_id", "reason").write.parquet(f"{out_dir}/quarantine")
    return checked


def merge_lines(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Merge all line reads into the current-lines table ``lines/``; returns the table."""
    return upsert_lines(read_table(spark, base, "text_lines"), f"{out_dir or new_scratch_dir(spark, 'lines')}/lines")


def resubmit_stopped(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Run the stopped requests again; returns which they were, with the attempt that was run."""
    rerun_stopped(spark, base, out_dir or new_scratch_dir(spark, "requests"))
    return restart_stopped_runs(spark, base)


def refresh_stale(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the reports of stale files anew; returns which files were stale."""
    refresh_reports(spark, base, out_dir or new_scratch_dir(spark, "profiles"))
    return refresh_stale_profiles(spark, base)


def quarantine_lines(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write bad line reads apart from the clean ones; returns the bad ones."""
    return split_quarantine(spark, base, out_dir or new_scratch_dir(spark, "lines"))
