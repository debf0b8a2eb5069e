"""Product metadata lines: Python dict literals (or JSON objects) per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.literals import record_fields


def decode_meta(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``parsed`` (the line is a dict literal or JSON object), ``asin`` and
    ``title`` (set only when they are strings), decoded exactly."""
    return (lines.withColumn("_r", record_fields(F.col(line_col)))
            .select(*lines.columns, "_r.parsed", "_r.asin", "_r.title"))


def product_titles(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Accepted lines whose asin and title are non-empty strings.

    A title of spaces only is kept; titles are never trimmed or cut.  Extra
    input columns (such as a line id) are carried along.
    """
    keep = [c for c in lines.columns if c != line_col]
    return (decode_meta(lines, line_col)
            .where(F.col("parsed") & (F.length("asin") > 0) & (F.length("title") > 0))
            .select(*keep, "asin", "title"))


def meta_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that parse neither as a Python dict literal nor as a JSON object."""
    return (decode_meta(lines, line_col)
            .where(~F.col("parsed"))
            .select(*lines.columns))
