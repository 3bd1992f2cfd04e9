"""Current-line merges and summary upkeep: any batching gives the rebuild's result."""

import os

from pyspark.sql import functions as F

from lexiband.operators.lines import current_lines
from lexiband.plans import maintenance
from lexiband.sources.tables import read_table
from tests.conftest import data_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_batches_any_split_or_order_or_repeat(spark):
    base = data_dir("odd")
    lines = read_table(spark, base, "text_lines")
    whole = rows(maintenance.merge_line_versions(spark, base))
    by_month = [lines.where(F.month("read_at") == m) for m in range(1, 6)]
    by_id = [lines.where(F.col("line_id") % 3 == k) for k in range(3)]
    assert rows(maintenance.merge_batches(by_month)) == whole
    assert rows(maintenance.merge_batches(list(reversed(by_month)))) == whole
    assert rows(maintenance.merge_batches(by_id + by_id[:1])) == whole


def test_summary_upkeep_equals_rebuild(spark, scratch):
    base = data_dir("sf0.001")
    lines = read_table(spark, base, "text_lines")
    files = read_table(spark, base, "corpus_files")
    rebuilt = rows(maintenance.file_summaries(current_lines(lines), files))
    months = [lines.where(F.month("read_at") == m) for m in range(1, 6)]
    first = maintenance.update_file_summaries(spark, months, files, os.path.join(scratch, "a"))
    assert rows(first) == rebuilt
    # Two batches, the second applied twice.
    halves = [lines.where(F.col("line_id") % 2 == 0), lines.where(F.col("line_id") % 2 == 1)]
    second = maintenance.update_file_summaries(spark, halves + halves[1:], files, os.path.join(scratch, "b"))
    assert rows(second) == rebuilt


def test_summary_upkeep_goes_on_over_several_calls(spark, scratch):
    base = data_dir("sf0.001")
    lines, files = read_table(spark, base, "text_lines"), read_table(spark, base, "corpus_files")
    state = os.path.join(scratch, "calls")
    for k in range(3):
        kept = maintenance.update_file_summaries(spark, [lines.where(F.col("line_id") % 3 == k)], files, state)
    assert rows(kept) == rows(maintenance.file_summaries(current_lines(lines), files))
