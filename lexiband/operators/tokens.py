"""Cleaning lines and splitting them into word and letter occurrences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiband.functions.text import clean_text, letter_array, word_array

def normalize(lines: DataFrame, text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``clean_text``; every row is kept, null stays null."""
    return lines.select(*keep, clean_text(text).alias("clean_text"))


def token_array(kind: str, text: str = "text"):
    if kind == "word":
        return word_array(text)
    if kind == "letter":
        return letter_array(text)
    raise ValueError(f"kind must be 'word' or 'letter', not {kind!r}")


def tokens(
    lines: DataFrame,
    kind: str = "word",
    text: str = "text",
    keep: Sequence[str] = (),
    with_pos: bool = False,
) -> DataFrame:
    """One row per word (or letter) occurrence: ``keep`` columns, [pos,] item.

    The item column is named after the kind. ``pos`` is the 1-based position
    among the line's items. Null, empty and letterless lines give no rows.
    Tokenising and exploding stay in the scan's code-generated stage.
    """
    arr = token_array(kind, text)
    if with_pos:
        out = lines.select(*keep, F.posexplode(arr).alias("pos", kind))
        return out.select(*keep, (F.col("pos") + 1).cast("long").alias("pos"), kind)
    return lines.select(*keep, F.explode(arr).alias(kind))
