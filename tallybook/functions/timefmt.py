"""Timestamp parsing for status payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status times look like 'Mon Mar 02 04:19:27 +0000 2026'.  Spark parses no
# day-of-week names, so the leading 'Mon ' is skipped and the rest is read with
# this pattern.
STATUS_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def parse_status_time(text: Column) -> Column:
    """TIMESTAMP of a status ``created_at`` string; null when it does not parse."""
    return F.try_to_timestamp(F.substring(text, 5, 64), F.lit(STATUS_TIME_PATTERN))
