"""Windowed counts over a timestamp column.

Counts are aggregated per (key, finest bucket) first, so a hot key costs one
row per bucket and map task before any shuffle; sliding windows are then formed
from bucket counts instead of replicating raw rows into every window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _interval(seconds: int) -> str:
    return f"{seconds} seconds"


def bucket_start(ts: Column, seconds: int, offset_seconds: int = 0) -> Column:
    """Start of the epoch-aligned (plus offset) bucket of ``seconds`` holding
    ``ts``; an expression, so several bucket sizes can be taken in one pass."""
    size = seconds * 1_000_000
    off = (offset_seconds % seconds) * 1_000_000
    micros = F.unix_micros(ts) - F.lit(off)
    return F.timestamp_micros(F.floor(micros / F.lit(size)).cast("bigint") * F.lit(size) + F.lit(off))


def tumbling_counts(df: DataFrame, ts: str, key: str, seconds: int, count_name: str,
                    offset_seconds: int = 0, start_name: str = "window_start",
                    end_name: str = "window_end") -> DataFrame:
    """Count rows per key in half-open tumbling windows of ``seconds``, aligned
    to the epoch plus ``offset_seconds``; only non-empty (window, key) pairs."""
    w = F.window(F.col(ts), _interval(seconds), _interval(seconds),
                 _interval(offset_seconds % seconds))
    return (df.groupBy(w.alias("_w"), F.col(key))
            .agg(F.count(F.lit(1)).alias(count_name))
            .select(F.col("_w.start").alias(start_name), F.col("_w.end").alias(end_name),
                    key, count_name))


def sliding_counts(df: DataFrame, ts: str, key: str, size_seconds: int, slide_seconds: int,
                   count_name: str) -> DataFrame:
    """Count rows per key in windows of ``size_seconds`` starting every
    ``slide_seconds`` (epoch-aligned); a row belongs to every window holding it.

    Rows are first counted per slide-sized bucket, then each bucket is added to
    the ``size / slide`` windows that contain it.
    """
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    per = size_seconds // slide_seconds
    buckets = tumbling_counts(df, ts, key, slide_seconds, "_n", start_name="_b", end_name="_e")
    starts = F.sequence(F.lit(0), F.lit(per - 1))
    return (buckets
            .select(F.explode(starts).alias("_k"), "_b", key, "_n")
            .withColumn("window_start",
                        F.timestamp_seconds(F.unix_seconds("_b") - F.col("_k") * slide_seconds))
            .groupBy("window_start", key).agg(F.sum("_n").alias(count_name))
            .withColumn("window_end",
                        F.timestamp_seconds(F.unix_seconds("window_start") + size_seconds))
            .select("window_start", "window_end", key, count_name))


def top_n_per_window(counts: DataFrame, window_col: str, count_col: str, key: str,
                     n: int) -> DataFrame:
    """Rank keys within each window by count descending, ties by key ascending;
    keep ranks 1..n (adds ``rank``)."""
    w = Window.partitionBy(window_col).orderBy(F.col(count_col).desc(), F.col(key).asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
