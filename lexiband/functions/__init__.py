"""Column expressions shared by the operators."""

from lexiband.functions.text import (
    LETTER_PATTERN,
    WORD_PATTERN,
    clean_text,
    letter_array,
    lowered,
    word_array,
)
from lexiband.functions.thresholds import (
    BAND_NAMES,
    DEFAULT_WIDTH_BP,
    band_bounds,
    band_size,
    threshold_columns,
)

__all__ = [
    "LETTER_PATTERN",
    "WORD_PATTERN",
    "BAND_NAMES",
    "DEFAULT_WIDTH_BP",
    "band_size",
    "band_bounds",
    "clean_text",
    "letter_array",
    "lowered",
    "threshold_columns",
    "word_array",
]
