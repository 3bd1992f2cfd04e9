"""Physical plans: no Python evaluation, pruned scans, no single-task shuffles per file."""

import pytest

from lexiband.operators.profile import SUMMARY_COLUMNS, frequency_tables, materialized_frequency_tables
from lexiband.operators.report import report_lines
from lexiband.plans import file_profile, requests, table_profile, vocabulary
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        table_profile.word_frequencies,
        table_profile.popular_words,
        file_profile.corpus_summary,
        file_profile.corpus_bands,
        requests.validate_profile_requests,
        vocabulary.line_content_counts,
        vocabulary.distinctive_words_per_file,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_core_plans(spark, fn):
    plan = plan_text(fn(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_per_file_ranking_never_uses_one_partition(spark):
    plan = plan_text(file_profile.corpus_bands(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan


def test_manifest_scan_is_pruned(spark):
    plan = plan_text(file_profile.corpus_summary(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "corpus_files" in line and "ReadSchema" in line]
    assert scans and all("ReadSchema: struct<file_id:bigint>" in s for s in scans)


def test_withdrawn_filter_reaches_the_scan(spark):
    from lexiband.plans.maintenance import withdraw_deleted_reports

    plan = plan_text(withdraw_deleted_reports(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(deleted_at)]" in plan


def test_line_versions_sort_only_after_the_shuffle(spark):
    from lexiband.operators.lines import current_lines
    from lexiband.sources.tables import read_table

    plan = plan_text(current_lines(read_table(spark, data_dir("sf0.001"), "text_lines")))
    scan_side = plan.split("Exchange hashpartitioning(file_id", 1)[1]
    # Below the shuffle there is only the scan: no map-side sort of the reads.
    assert "Sort [" not in scan_side and "SortAggregate" not in scan_side


def test_report_tables_are_laid_out_once(spark):
    scalars = ", ".join(f"{i}L as {name}" for i, name in enumerate(SUMMARY_COLUMNS, 20))
    summary = spark.sql(f"select 1L as file_id, 'made up' as file_name, {scalars}")
    bands = spark.sql("select 1L as file_id, 'word' as kind, 'popular' as band, 1L as rank, 'cat' as item, 2L as frequency")
    plan = report_lines(summary, bands, ["file_id"], "file_name")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate ") == 2


def test_letters_are_counted_over_runs_of_letters(spark):
    rows = spark.createDataFrame([(1, "A cat, a\u212ait x"), (1, "cat"), (2, None), (2, "b 1"), (None, "x")], "file_id long, text string")
    for once, each in zip(materialized_frequency_tables(rows, ["file_id"]), frequency_tables(rows, ["file_id"]), strict=True):
        assert once.schema.names == each.schema.names
        assert {tuple(r) for r in once.collect()} == {tuple(r) for r in each.collect()}
