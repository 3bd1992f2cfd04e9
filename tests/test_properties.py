"""Laws of the whole-table profile on the test tables."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexiband.operators.ranking import rank_large
from lexiband.plans import table_profile
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_frequencies_sum_to_total_and_ranks_are_dense(spark, folder):
    base = data_dir(folder)
    freq = table_profile.word_frequencies(spark, base).collect()
    total = table_profile.total_words(spark, base).first().total_words
    assert sum(r.frequency for r in freq) == total
    assert table_profile.distinct_words(spark, base).first().distinct_words == len(freq)
    for ranked in (table_profile.word_ranks(spark, base), table_profile.letter_ranks(spark, base)):
        rows = sorted(ranked.collect(), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.frequency >= b.frequency for a, b in zip(rows, rows[1:]))
        assert all(a[1] < b[1] for a, b in zip(rows, rows[1:]) if a.frequency == b.frequency)


def test_frequency_order_is_sorted(spark):
    rows = table_profile.frequency_order(spark, data_dir("sf0.001")).collect()
    keys = [(-r.frequency, r.word) for r in rows]
    assert keys == sorted(keys)


WORDS = st.text(alphabet="ab", min_size=1, max_size=18)


@settings(max_examples=12, deadline=None)
@given(
    st.dictionaries(st.tuples(st.sampled_from([1, 2]), WORDS), st.integers(min_value=1, max_value=3), min_size=1, max_size=40),
    st.sampled_from([1, 2, 3, 5]),
)
def test_ranks_match_a_sort(spark, table, ranges):
    rows = [(corpus, word, freq) for (corpus, word), freq in table.items()]
    freq = spark.createDataFrame(rows, "corpus long, word string, frequency long")
    got = sorted(tuple(r) for r in rank_large(freq, "word", ["corpus"], ranges=ranges).collect())
    exp = []
    for corpus in {c for c, _, _ in rows}:
        items = sorted(((-f, w) for c, w, f in rows if c == corpus))
        exp += [(corpus, i + 1, w, -f, len(items)) for i, (f, w) in enumerate(items)]
    assert got == sorted(exp)
