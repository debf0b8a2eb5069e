"""Sliding post counts per author on the live feed, and each author's busiest windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybook.operators import statuses as S
from tallybook.operators import windows as W
from tallybook.session import job_dir
from tallybook.streaming.feed_stream import read_batches, read_feed_stream, run, stream_session, write_batch

COUNTS_SCHEMA = ("window_minutes INT, window_start TIMESTAMP, window_end TIMESTAMP, screen_name STRING, "
                 "n_posts BIGINT, batch_id BIGINT")
WINDOW = ["window_minutes", "window_start", "window_end", "screen_name"]


def sliding_author_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, sizes_minutes=(1, 10),
                          slide_seconds: int = 30, interval: str = "30 seconds", lateness_seconds: int | None = None,
                          available_now: bool = True, max_files_per_trigger: int | None = None,
                          feed_glob: str = "status_feed.parquet",
                          partitions: int | None = None) -> DataFrame | StreamingQuery:
    """Count plain posts per author in windows that start every ``slide_seconds``.

    One streaming aggregation keeps the counts of all windows; each task combines its posts by
    window and author before the shuffle.  Every ``interval`` the counts that changed are written
    under ``out_dir/counts``, in a folder for each batch.  A replay returns the final count of
    every window, the largest that was written for it.

    Without ``lateness_seconds`` no late arrival is ever dropped, and counts are kept for good.
    With it, windows that ended this long before the latest post are final and leave the state.
    """
    spark = stream_session(spark, partitions)
    out_dir = out_dir or job_dir(spark, "sliding_author_counts")
    posts = S.plain_posts(S.decode(read_feed_stream(spark, tables_dir, max_files_per_trigger, feed_glob)))
    starts = F.flatten(F.array(*[_starts(minutes, slide_seconds) for minutes in sizes_minutes]))
    keyed = (posts.select("screen_name", W.bucket_start(F.col("received_at"), slide_seconds).alias("bucket"))
             .select("screen_name", F.explode(starts).alias("w")).select("screen_name", "w.*"))
    if lateness_seconds is not None:
        keyed = keyed.withWatermark("window_start", f"{lateness_seconds + 60 * max(sizes_minutes)} seconds")
    counts = keyed.groupBy("window_minutes", "window_start", "screen_name").agg(F.count(F.lit(1)).alias("n_posts"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        end = F.timestamp_seconds(F.unix_seconds("window_start") + 60 * F.col("window_minutes"))
        write_batch(batch.withColumn("window_end", end), f"{out_dir}/counts", batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(emit)
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    query = run(writer, available_now, interval)
    return final_counts(spark, out_dir) if available_now else query


def _starts(minutes: int, slide_seconds: int) -> Column:
    """The windows of one size that hold the bucket in the column ``bucket``."""
    back = F.sequence(F.lit(0), F.lit(minutes * 60 - slide_seconds), F.lit(slide_seconds))
    return F.transform(back, lambda seconds: F.struct(
        F.lit(minutes).cast("int").alias("window_minutes"),
        F.timestamp_seconds(F.unix_seconds("bucket") - seconds).alias("window_start")))


def final_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every window that :func:`sliding_author_counts` wrote to ``out_dir``."""
    counts = read_batches(spark, f"{out_dir}/counts", COUNTS_SCHEMA)
    return counts.groupBy(*WINDOW).agg(F.max("n_posts").alias("n_posts"))  # counts only grow


def busiest_windows(counts: DataFrame) -> DataFrame:
    """For each window size and author the window with the most posts, the earliest of equal ones."""
    first = F.max(F.struct("n_posts", (-F.unix_micros("window_start")).alias("order"), "window_start", "window_end"))
    return (counts.groupBy("window_minutes", "screen_name").agg(first.alias("peak"))
            .select("window_minutes", "screen_name", "peak.window_start", "peak.window_end", "peak.n_posts"))


def author_peak_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """Replay the feed and report each author's busiest minute and busiest ten minutes:
    (window_minutes, screen_name, window_start, window_end, n_posts).

    The counts of all sliding windows stay under ``out_dir/counts``; another run into the same
    folder goes on with the messages that came since.  ``options`` are those of
    :func:`sliding_author_counts`.
    """
    return busiest_windows(sliding_author_counts(spark, tables_dir, out_dir, **options))


# Equivalent SQL (DuckDB dialect) over the counts of :func:`sliding_author_counts`.
BUSIEST_WINDOWS_SQL = """
SELECT window_minutes, screen_name, window_start, window_end, n_posts FROM ({counts}) c
QUALIFY row_number() OVER (PARTITION BY window_minutes, screen_name ORDER BY n_posts DESC, window_start) = 1
"""
