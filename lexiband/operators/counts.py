"""Frequency tables and per-corpus totals.

Counting is a keyed aggregate with map-side partial aggregation: each task
reduces its occurrences to one row per (corpus, item) before the shuffle, so a
hot word or a hot corpus adds at most one row per task to the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiband.operators.tokens import tokens


def frequencies(token_rows: DataFrame, item: str, by: Sequence[str] = ()) -> DataFrame:
    """``by`` + item + frequency (long): one row per distinct item of a corpus."""
    return token_rows.groupBy(*by, item).agg(F.count(F.lit(1)).alias("frequency"))


def item_frequencies(lines: DataFrame, kind: str, by: Sequence[str] = (), text: str = "text") -> DataFrame:
    """Tokenise ``lines`` and count each item per corpus."""
    return frequencies(tokens(lines, kind, text, keep=by), kind, by)


def totals(freq: DataFrame, kind: str, by: Sequence[str] = ()) -> DataFrame:
    """Per corpus: total_<kind>s (occurrences) and distinct_<kind>s.

    With no ``by`` the result has exactly one row, zeros for no input.
    """
    aggs = [
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("long").alias(f"total_{kind}s"),
        F.count(F.lit(1)).cast("long").alias(f"distinct_{kind}s"),
    ]
    return freq.groupBy(*by).agg(*aggs)
