"""Operational jobs write what they promise and log every attempt."""

import glob
import os
import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from lexiband.plans import maintenance, operations, requests, runs
from lexiband.operators.requests import STANDALONE_MASTER
from lexiband.sources.tables import TABLES, read_table
from tests.conftest import data_dir


def test_run_requests_writes_reports_and_logs(spark, scratch):
    base = data_dir("sf0.001")
    lines = operations.run_requests(spark, base, scratch)
    valid = requests.validate_profile_requests(spark, base).where("valid").count()
    assert lines.select("request_id").distinct().count() == valid
    log = spark.read.parquet(os.path.join(scratch, "run_log"))
    counts = {r.status: r["count"] for r in log.groupBy("status").count().collect()}
    assert counts == {"started": valid, "succeeded": valid}
    invalid = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert invalid.count() == requests.validate_profile_requests(spark, base).where("not valid").count()
    reports = glob.glob(os.path.join(scratch, "reports", "path=*", "part-*"))
    assert reports
    with open(reports[0]) as fh:
        text = fh.read().splitlines()
    assert text[0] == "-" * 93 and text[1].startswith("Output for file: ")


def test_rerun_only_touches_stopped_requests(spark, scratch):
    base = data_dir("sf0.001")
    todo = {r.request_id for r in runs.restart_stopped_runs(spark, base).collect()}
    operations.rerun_stopped(spark, base, scratch)
    log = spark.read.parquet(os.path.join(scratch, "run_log"))
    started = {r.request_id for r in log.where("status = 'started'").collect()}
    assert started == todo
    valid = {r.request_id for r in requests.validate_profile_requests(spark, base).where("valid").collect()}
    failed = {r.request_id: r.message for r in log.where("status = 'failed'").collect()}
    assert failed.keys() == todo - valid and all(m.startswith("invalid request: ") for m in failed.values())


def test_quarantine_split_is_complete(spark, scratch):
    base = data_dir("odd")
    bad = operations.split_quarantine(spark, base, scratch)
    clean = spark.read.parquet(os.path.join(scratch, "clean"))
    total = read_table(spark, base, "text_lines")
    assert clean.join(bad, "line_id", "left_semi").count() == 0
    assert clean.select("line_id").union(bad.select("line_id")).distinct().count() == total.select("line_id").distinct().count()


def test_withdraw_removes_rows(spark, scratch):
    base = data_dir("sf0.01")
    files = read_table(spark, base, "corpus_files")
    from lexiband.plans import file_profile

    summary, bands = file_profile.corpus_summary(spark, base), file_profile.corpus_bands(spark, base)
    s2, b2 = operations.withdraw(summary, bands, files)
    gone = files.where(F.col("deleted_at").isNotNull()).select("file_id")
    assert s2.join(gone, "file_id", "left_semi").count() == 0
    assert b2.join(gone, "file_id", "left_semi").count() == 0
    assert s2.count() == summary.count() - gone.count()


def test_refresh_rewrites_only_stale_reports(spark, scratch):
    base = data_dir("sf0.001")
    stale = {r.file_id for r in runs.refresh_stale_profiles(spark, base).collect()}
    summary = operations.refresh_reports(spark, base, scratch)
    assert {r.file_id for r in summary.collect()} == stale
    written = {
        int(os.path.basename(os.path.dirname(p)).split("=", 1)[1])
        for p in glob.glob(os.path.join(scratch, "reports", "file_id=*", "report=*"))
    }
    assert written == stale


def tables_with(spark, folder, lines, requests=()):
    """A folder of tables made up for a test: files 1 and 2 with (file_id, line_no, text, minute read) lines."""
    day = datetime(2026, 1, 1)
    files = [(i, "s3://b", "in", f"f{i}.txt", "news", None, None, day, None) for i in (1, 2)]
    reads = [(n, f, no, text, day + timedelta(minutes=at)) for n, (f, no, text, at) in enumerate(lines)]
    rows = {"text_lines": reads, "corpus_files": files, "profile_requests": list(requests), "run_log": []}
    for name, content in rows.items():
        spark.createDataFrame(content, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_requests_for_one_report_leave_the_latest_whole(spark, scratch):
    text = " ".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    asked = [
        (i, datetime(2026, 1, 2, hour), "standalone", "spark://host:7077", "in", "out", "f1.txt", bp, 500, 500)
        for i, hour, bp in ((1, 5, 500), (2, 9, 3000), (3, 9, 1000), (4, 7, 2000))
    ]
    base = tables_with(spark, f"{scratch}/tables", [(1, 1, text, 0)], asked)
    lines = operations.run_requests(spark, base, f"{scratch}/out").where("request_id = 3").orderBy("line_no").collect()
    (path,) = glob.glob(f"{scratch}/out/reports/path=out%2Foutput-f1.txt/part-*")
    with open(path) as file:
        assert file.read().splitlines() == [r.line for r in lines]


def test_published_paths(spark, scratch):
    day = datetime(2026, 1, 2)
    asked = [
        (i, day + timedelta(hours=i), mode, master, "in", out, "f1.txt", 500, 500, 500)
        for i, (mode, master, out) in enumerate([
            ("standalone", "spark://host:7077", "out"), ("emr", "s3://b", "out"), ("emr", "s3://b", "out/"), ("standalone", "nowhere", "out"),
            ("standalone", "spark://host:7077", ""),
        ])
    ]
    base = tables_with(spark, f"{scratch}/tables", [(1, 1, "some words", 0)], asked)
    lines = operations.publish_reports(spark, base, f"{scratch}/out")
    assert {(r.path, r.request_id) for r in lines.collect()} == {("out/output-f1.txt", 0), ("s3://b/out/output-f1.txt", 2), ("output-f1.txt", 4)}
    assert len(glob.glob(f"{scratch}/out/reports/path=*/part-*")) == 3
    log = spark.read.parquet(f"{scratch}/out/run_log").groupBy("status").count().collect()
    assert {tuple(r) for r in log} == {("started", 3), ("succeeded", 3)}


def test_master_url_with_a_line_feed_is_bad():
    pattern = STANDALONE_MASTER.replace("(?U)", "").replace("\\z", "\\Z")
    assert re.search(pattern, "spark://host:7077") and not re.search(pattern, "spark://host:7077\n")


def test_jobs_write_their_results_and_return_the_listed_rows(spark, scratch):
    base = data_dir("sf0.001")
    cases = [
        (operations.run_all_requests, requests.run_profile_requests, ["quarantine", "reports", "run_log"]),
        (operations.quarantine_requests, requests.validate_profile_requests, ["quarantine"]),
        (operations.merge_lines, maintenance.merge_line_versions, ["lines"]),
        (operations.resubmit_stopped, runs.restart_stopped_runs, ["reports", "run_log"]),
        (operations.refresh_stale, runs.refresh_stale_profiles, ["reports"]),
        (operations.quarantine_lines, maintenance.quarantine_bad_lines, ["clean", "quarantine"]),
    ]
    for job, listed, written in cases:
        got, expected = job(spark, base, f"{scratch}/{job.__name__}"), listed(spark, base)
        assert got.columns == expected.columns and sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
        assert set(written) <= set(os.listdir(f"{scratch}/{job.__name__}"))
    again = operations.merge_lines(spark, base, f"{scratch}/merge_lines")
    assert sorted(map(str, again.collect())) == sorted(map(str, maintenance.merge_line_versions(spark, base).collect()))
