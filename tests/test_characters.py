"""The non-letter character audit against a direct Python count."""

from collections import Counter

import pytest

from lexiband.plans import table_profile, vocabulary
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_non_letter_characters_match_python(spark, sf):
    base = data_dir(sf)
    lines = table_profile.current_text(spark, base).select("file_id", "line_no", "text").collect()
    occurrences, line_counts = Counter(), Counter()
    for r in lines:
        if r.text is None:
            continue
        chars = [c for c in r.text.lower() if not ("a" <= c <= "z")]
        occurrences.update(chars)
        line_counts.update(set(chars))
    got = {r.ch: (r.code_point, r.occurrences, r.lines) for r in vocabulary.non_letter_characters(spark, base).collect()}
    exp = {c: (ord(c), occurrences[c], line_counts[c]) for c in occurrences}
    assert got == exp
