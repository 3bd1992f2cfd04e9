"""Jobs on empty tables give empty results or zero totals, never errors."""

import pytest

from lexiband.plans import  requests, table_profile
from lexiband.sources.tables import TABLES


@pytest.fixture(scope="module")
def empty_base(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty-tables"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{base}/{name}.parquet")
    return base


def test_totals_of_empty_tables_are_zero(spark, empty_base):
    assert table_profile.total_words(spark, empty_base).first().total_words == 0
    assert tuple(table_profile.word_thresholds(spark, empty_base).first()) == (0, 0, 0, 0, 0)
