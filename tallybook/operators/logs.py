"""Producer log check: post lines per author screen name.

A post line contains ``tweet from`` (older format) or ``tweet #<digits> from``
(current format).  Its screen name is the text between the first ``@`` and the
last ``[`` after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.operators.windows import bucket_start

POST_LINE = r"tweet from|tweet #[0-9]+ from"
NAME_PAIR = r"@.*\["
NAME = r"^[^@]*@(.*)\["
TIME = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}"


def post_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Post lines with ``has_name`` and ``screen_name`` (null without a name)."""
    line = F.col(line_col)
    has_name = line.rlike(NAME_PAIR)
    return (lines.where(line.rlike(POST_LINE))
            .withColumn("has_name", has_name)
            .withColumn("screen_name", F.when(has_name, F.regexp_extract(line, NAME, 1))))


def author_line_counts(posts: DataFrame) -> DataFrame:
    """(screen_name, n_lines) over post lines that carry a name."""
    return (posts.where(F.col("has_name")).groupBy("screen_name")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def unnamed_post_lines(posts: DataFrame) -> DataFrame:
    return posts.where(~F.col("has_name"))


def with_time(posts: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``logged_at``, the first time in the line (UTC), or null."""
    found = F.concat(F.regexp_extract(line_col, TIME, 0), F.lit(" +0000"))
    return posts.withColumn("logged_at", F.try_to_timestamp(found, F.lit("yyyy-MM-dd HH:mm:ss,SSS Z")))


def compare_counts(logged: DataFrame, counted: DataFrame, minutes: int = 10) -> DataFrame:
    """Posts in the log and posts counted, side by side per author and window of ``minutes``.

    Both inputs are ``(at, screen_name)``, a row for each post; ``agrees`` tells whether
    their numbers are equal."""
    both = logged.withColumn("log", F.lit(True)).unionByName(counted.withColumn("log", F.lit(False)))
    start = bucket_start(F.col("at"), minutes * 60).alias("window_start")
    return (both.groupBy(start, "screen_name")
            .agg(F.count_if("log").alias("n_logged"), F.count_if(~F.col("log")).alias("n_counted"))
            .select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"),
                    "screen_name", "n_logged", "n_counted", (F.col("n_logged") == F.col("n_counted")).alias("agrees")))
