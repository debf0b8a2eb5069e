"""Text predicates and CSV rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4180 output: quote a field only when it holds the delimiter, a quote or a
# line break, double inner quotes, and keep surrounding spaces.
RFC4180_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def contains_word(text: Column, word: str) -> Column:
    """Case-insensitive literal substring test (no pattern characters)."""
    return F.lower(text).contains(F.lower(F.lit(word)))


def first_segment(text: Column, sep: str = ",") -> Column:
    """The text up to, not including, its first ``sep`` (all of it if none)."""
    return F.substring_index(text, sep, 1)


def csv_line(*cols: Column) -> Column:
    """One RFC 4180 CSV record (no line terminator) from the given columns."""
    return F.to_csv(F.struct(*cols), RFC4180_OPTIONS)
