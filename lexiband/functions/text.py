"""Text cleaning and tokenising as JVM-side column expressions.

Text is lower-cased with Spark's ``lower``, which applies the full Unicode
rules of the JVM (the Kelvin sign becomes ``k``; a dotted capital I becomes
``i`` followed by a combining dot). After that, every character outside
``a-z`` separates tokens: digits, hyphens, apostrophes, accented and
non-Latin letters, white space and symbols alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of two or more a-z letters; a letter is any a-z.
WORD_PATTERN = "[a-z]{2,}"
LETTER_PATTERN = "[a-z]"
NON_LETTER_RUN = "[^a-z]+"


def _col(text: str | Column) -> Column:
    return F.col(text) if isinstance(text, str) else text


def lowered(text: str | Column) -> Column:
    """Full Unicode lower-casing."""
    return F.lower(_col(text))


def clean_text(text: str | Column) -> Column:
    """Lower-case, turn each run of non a-z characters into one space, trim.

    Null stays null; empty or letterless text gives ''. Applying it twice
    changes nothing.
    """
    return F.trim(F.regexp_replace(lowered(text), NON_LETTER_RUN, " "))


def word_array(text: str | Column, min_length: int = 2) -> Column:
    """Array of the words of a line, in order; null text gives null."""
    pattern = WORD_PATTERN if min_length == 2 else "[a-z]{%d,}" % min_length
    return F.regexp_extract_all(lowered(text), F.lit(pattern), 0)


def letter_array(text: str | Column) -> Column:
    """Array of the a-z letters of a line, in order; null text gives null."""
    return F.regexp_extract_all(lowered(text), F.lit(LETTER_PATTERN), 0)
