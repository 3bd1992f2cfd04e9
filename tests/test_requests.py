"""Request checks on made-up requests: repeats with nulls, first failing rule, file resolution."""

from datetime import datetime

from lexiband.operators.requests import repeated, validate
from tests.conftest import FILE_SCHEMA

REQUEST_SCHEMA = (
    "request_id long, submitted_at timestamp_ntz, mode string, master string, input_dir string, "
    "output_dir string, file_name string, popular_bp int, common_bp int, rare_bp int"
)


def t(day, hour=0):
    return datetime(2026, 2, day, hour)


# Made-up requests and files for the test.
REQUESTS = [
    (1, t(3), "standalone", "spark://10.0.0.1:7077", "in", "out", "a.txt", None, None, None),
    (2, t(1), "standalone", "spark://10.0.0.1:7077", "in", "out", "a.txt", None, None, None),  # repeat of 1, earlier
    (3, t(1), "standalone", "spark://10.0.0.1:7077", "in", "out", "a.txt", None, None, None),  # same time as 2
    (4, t(2), "emr", "s3://b", "in", None, None, 500, None, None),
    (5, t(4), "emr", "s3://b", "in", None, None, 500, None, None),  # nulls match nulls
    (6, t(5), "emr", "s3://b", "in", None, None, None, None, None),  # null differs from 500
    (7, t(6), "standalone", "spark//10.0.0.1:7077", "in", "out", "a.txt", None, None, None),
    (8, t(6), "standalone", "spark://h:1", "in", "out", "a.txt", 6000, 3000, 2000),
    (9, t(6), "emr", "s3://c", "in", "out", "a.txt", None, None, None),
    (12, t(6), "emr", "s3://b", "in", None, "a.txt", None, None, None),
    (10, t(6), "emr", "", "in", "out", "A.txt", None, None, None),
    (11, t(6), "emr", "s3://b", "in", "out", "a.txt", 0, 0, 10000),
]
FILES = [
    (100, "s3://b", "in", "a.txt", "news", "en", None, t(1), None),
    (101, "s3://c", "in", "a.txt", "news", "en", None, t(2), None),  # later registration wins for standalone
    (102, "s3://c", "in", "a.txt", "news", "en", None, t(3), t(4)),  # withdrawn: never matches
]


def test_repeats_group_nulls_and_pick_the_earliest(spark):
    reqs = spark.createDataFrame(REQUESTS, REQUEST_SCHEMA)
    got = {r.request_id: (r.first_request_id, r.copies) for r in repeated(reqs).collect()}
    assert got == {1: (2, 3), 2: (2, 3), 3: (2, 3), 4: (4, 2), 5: (4, 2)}


def test_first_failing_rule_and_resolved_file(spark):
    reqs = spark.createDataFrame(REQUESTS, REQUEST_SCHEMA)
    files = spark.createDataFrame(FILES, FILE_SCHEMA)
    got = {r.request_id: (r.file_id, r.valid, r.reason) for r in validate(reqs, files).collect()}
    assert got[1] == (101, True, None)
    assert got[4] == (None, False, "no_file_name")
    assert got[12] == (100, False, "no_output_dir")
    assert got[7] == (101, False, "bad_master")
    assert got[8] == (101, False, "bad_widths")
    assert got[9] == (101, True, None)
    assert got[10] == (None, False, "bad_master")
    assert got[11] == (100, True, None)
