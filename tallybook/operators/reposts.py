"""Repost counting: running totals on minute ticks, leaderboards, 15-minute
window maxima and the periodic top-posts report.

A tick T is a minute boundary; a post's total at T counts its reposts received
strictly before T.  Reposts are first reduced to per-(post, minute) increments,
so a post holding a large share of all reposts costs one row per minute; the
dense per-tick snapshot is then generated from those increments and summed in a
per-post running window whose size is bounded by the number of ticks, not by
the number of reposts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.operators.windows import bucket_start, top_n_per_window
from tallybook.session import job_dir, shared_dir

WINDOW_MINUTES = 15


def tick_bounds(feed: DataFrame, ts: str = "received_at") -> tuple[int, int] | None:
    """First and last tick in epoch seconds: the first minute boundary strictly
    after the earliest and after the latest ``ts`` of the feed.  One aggregate
    row is fetched; None for an empty feed."""
    row = feed.agg(epoch_minute(F.min(ts)).alias("lo"), epoch_minute(F.max(ts)).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"] + 60, row["hi"] + 60


def epoch_minute(ts: Column) -> Column:
    """Epoch seconds of the minute holding ``ts`` (independent of time zone)."""
    return F.unix_seconds(bucket_start(ts, 60))


def first_tick_after(ts: str) -> Column:
    """The first minute boundary strictly after ``ts``."""
    return bucket_start(F.col(ts), 60) + F.expr("INTERVAL 1 MINUTE")


def minute_increments(reposts: DataFrame, ts: str = "received_at") -> DataFrame:
    """(post_id, tick, n): reposts that first count at ``tick``."""
    return (reposts.groupBy("post_id", first_tick_after(ts).alias("tick"))
            .agg(F.count(F.lit(1)).alias("n")))


def dense_running_sum(increments: DataFrame, step_col: str, last_step: int, step: str,
                      total_col: str, stop_col: str | None = None) -> DataFrame:
    """Per post, one row per step from its first increment up to ``last_step``
    (epoch seconds), with the running sum of increments in ``total_col``.

    ``increments`` holds at most one row per (post_id, step).  One window over
    them gives each row its running total and the next row's step; the row is
    then expanded to every step until that next one, so the input is read once
    and only the (small) increments are sorted.  With ``stop_col`` (a
    per-post timestamp on the increments) no step after it is produced.
    """
    interval = F.expr(f"INTERVAL {step}")
    w = Window.partitionBy("post_id").orderBy(step_col)
    running = (increments
               .withColumn(total_col, F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .withColumn("_next", F.lead(step_col).over(w)))
    until = F.coalesce(F.col("_next") - interval, F.timestamp_seconds(F.lit(last_step)))
    if stop_col:
        until = F.least(until, F.col(stop_col))
        running = running.where(F.col(step_col) <= F.col(stop_col))
    return running.select(F.explode(F.sequence(F.col(step_col), until, interval)).alias(step_col),
                          "post_id", F.col(total_col).cast("bigint").alias(total_col))


def running_totals(reposts: DataFrame, last_tick: int, ts: str = "received_at") -> DataFrame:
    """(snapshot_at, post_id, total) at every tick from a post's first repost
    to ``last_tick`` (epoch seconds); idle posts keep their row and totals never
    fall."""
    incs = minute_increments(reposts, ts)
    return (dense_running_sum(incs, "tick", last_tick, "1 MINUTE", "total")
            .withColumnRenamed("tick", "snapshot_at")
            .select("snapshot_at", "post_id", "total"))


def leaderboard(totals: DataFrame, n: int = 10) -> DataFrame:
    """Top n posts per snapshot by total, ties by post_id."""
    return (top_n_per_window(totals, "snapshot_at", "total", "post_id", n)
            .select("snapshot_at", "rank", "post_id", "total"))


# Running totals are pruned by one bound for each of this many periods of the feed.
PRUNING_PERIODS = 64


def top_running_totals(increments: DataFrame, step_col: str, last_step: int, step_seconds: int,
                       n: int, pool_factor: int = 4) -> DataFrame:
    """Top n posts at every step by running total (ties by post_id), without
    expanding every post to every step.

    ``increments`` holds (post_id, ``step_col``, n), at most one row per post
    and step.  Totals only grow.  The n-th largest total at step T among a
    pool of the posts with the largest final totals is a lower bound L(T) on
    the n-th largest total of all posts, and it never falls.  A post whose
    final total is below L(T) cannot rank at T or later, so its steps are cut
    at the first period whose bound exceeds its final total.  L comes from the
    pool's own totals (pool size x steps rows); one number for each of
    :data:`PRUNING_PERIODS` periods is brought to the Spark driver.  The result
    equals ranking the full running totals.  Adds ``total`` and ``rank``.
    """
    step = f"{step_seconds} SECONDS"
    shared_dir(increments.sparkSession)
    incs = increments.select("post_id", step_col, "n").checkpoint(eager=True)
    first = incs.agg(F.unix_seconds(F.min(step_col))).first()[0]
    first = last_step if first is None else first
    steps = (last_step - first) // step_seconds + 1
    period_seconds = max(1, -(-steps // PRUNING_PERIODS)) * step_seconds
    finals = incs.groupBy("post_id").agg(F.sum("n").alias("_final"))
    pool = finals.orderBy(F.col("_final").desc(), F.col("post_id").asc()).limit(pool_factor * n)
    pool_totals = dense_running_sum(incs.join(F.broadcast(pool.select("post_id")), "post_id", "left_semi"),
                                    step_col, last_step, step, "total")
    period = F.floor((F.unix_seconds(step_col) - first) / period_seconds) * period_seconds + first
    nth = (top_n_per_window(pool_totals, step_col, "total", "post_id", n)
           .where(F.col("rank") == n).groupBy(period.alias("period"))
           .agg(F.min("total").alias("bound"), F.count(F.lit(1)).alias("steps")))
    periods = period_bounds([(r["period"], r["bound"], r["steps"]) for r in nth.collect()],
                            last_step, step_seconds, period_seconds)
    stop = F.timestamp_seconds(F.lit(last_step))
    if periods:
        values = F.array(*[F.lit(b) for _, b in periods])
        starts = F.array(*[F.timestamp_seconds(F.lit(p)) for p, _ in periods])
        at_most = F.size(F.filter(values, lambda b: b <= F.col("_final")))
        cut = F.when(at_most < len(periods), F.element_at(starts, at_most + 1) - F.expr(f"INTERVAL {step}"))
        stop = F.coalesce(cut, stop)
    candidates = incs.join(finals.select("post_id", stop.alias("_stop")), "post_id")
    totals = dense_running_sum(candidates, step_col, last_step, step, "total", stop_col="_stop")
    return top_n_per_window(totals, step_col, "total", "post_id", n)


def period_bounds(rows: list[tuple[int, int, int]], last_step: int, step_seconds: int,
                  period_seconds: int) -> list[tuple[int, int]]:
    """(period start, bound) for the periods in which every step has a bound,
    in time order; ``rows`` are (period start, minimum bound, steps with a
    bound).  A period with a step lacking a bound (fewer than n pool posts
    yet) is left out, which only weakens the pruning."""
    per_period = period_seconds // step_seconds
    kept = []
    for start, bound, steps in sorted(rows):
        if steps == min(per_period, (last_step - start) // step_seconds + 1):
            kept.append((start, bound))
    return kept


def leaderboard_from_reposts(reposts: DataFrame, last_tick: int, n: int = 10, pool_factor: int = 4,
                             ts: str = "received_at") -> DataFrame:
    """Top n posts per minute tick by running total (see
    :func:`top_running_totals`); equals :func:`leaderboard` over the full
    running totals."""
    ranked = top_running_totals(minute_increments(reposts, ts), "tick", last_tick, 60, n, pool_factor)
    return ranked.select(F.col("tick").alias("snapshot_at"), "rank", "post_id", "total")


def window_increments(reposts: DataFrame, ts: str = "received_at", minutes: int = WINDOW_MINUTES,
                      count_col: str | None = None) -> DataFrame:
    """(post_id, window_start, n): reposts per post and epoch-aligned window;
    with ``count_col`` each row stands for that many reposts."""
    weight = F.sum(count_col) if count_col else F.count(F.lit(1))
    return (reposts.groupBy("post_id", bucket_start(F.col(ts), minutes * 60).alias("window_start"))
            .agg(weight.cast("bigint").alias("n")))


def last_window_start(last_tick: int, minutes: int = WINDOW_MINUTES) -> int:
    """Start (epoch seconds) of the window holding the last tick minus a minute."""
    span = minutes * 60
    return (last_tick - 60) // span * span


def window_max(reposts: DataFrame, last_tick: int, ts: str = "received_at",
               minutes: int = WINDOW_MINUTES, count_col: str | None = None) -> DataFrame:
    """Largest running total per post in each epoch-aligned window of ``minutes``
    of ticks (a tick T belongs to the window holding T minus one minute).

    Totals only grow, so the maximum is the total at the window's last tick,
    which counts every repost received in this or an earlier window.  It is
    computed from per-window counts with a running sum, without per-tick rows.
    With ``count_col`` each row stands for that many reposts.
    """
    per_window = window_increments(reposts, ts, minutes, count_col)
    last_start = last_window_start(last_tick, minutes)
    return (dense_running_sum(per_window, "window_start", last_start, f"{minutes} MINUTES", "max_total")
            .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES"))
            .select("window_start", "window_end", "post_id", "max_total"))


def top_posts(maxima: DataFrame, archive: DataFrame, n: int = 5) -> DataFrame:
    """Top n posts per window by ``max_total`` (ties by post_id) with author and
    text from the archive; a post missing there is kept and flagged deleted."""
    return with_archive(top_n_per_window(maxima, "window_start", "max_total", "post_id", n), archive)


def top_posts_from_reposts(reposts: DataFrame, last_tick: int, archive: DataFrame, n: int = 5,
                           ts: str = "received_at", minutes: int = WINDOW_MINUTES,
                           count_col: str | None = None) -> DataFrame:
    """:func:`top_posts` over :func:`window_max`, ranked without expanding every
    post to every window (see :func:`top_running_totals`)."""
    ranked = top_running_totals(window_increments(reposts, ts, minutes, count_col), "window_start",
                                last_window_start(last_tick, minutes), minutes * 60, n)
    top = ranked.select("window_start",
                        (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"),
                        "post_id", F.col("total").alias("max_total"), "rank")
    return with_archive(top, archive)


def with_archive(top: DataFrame, archive: DataFrame) -> DataFrame:
    """Ranked (window_start, window_end, rank, post_id, max_total) rows with the
    archived author and text; a missing post is kept and flagged deleted.

    The ranked rows are written first, so Spark knows how few ids it looks for
    and filters the archive by them where it is read."""
    spark = top.sparkSession
    path = job_dir(spark, "ranked_posts")
    top.write.parquet(path)
    top = spark.read.parquet(path)
    looked_up = archive.join(top.select("post_id"), "post_id", "left_semi").select(
        "post_id", F.col("screen_name").alias("_name"), F.coalesce("full_text", "text").alias("_text"),
        F.lit(True).alias("_found"))
    return (top.join(looked_up, "post_id", "left")
            .select("window_start", "window_end", "rank", "post_id",
                    F.col("max_total").alias("total"), F.col("_name").alias("screen_name"),
                    F.col("_text").alias("text"),
                    F.col("_found").isNull().alias("deleted")))


def post_message() -> Column:
    """A row of :func:`with_archive` as text to read: the author and post id, then the post
    between lines of three quotes; or that it was deleted."""
    number = F.col("post_id").cast("string")
    found = F.concat(F.lit("\n@"), F.coalesce("screen_name", F.lit("")), F.lit(" tweeted in #"), number,
                     F.lit(':\n"""\n'), F.coalesce("text", F.lit("")), F.lit('\n"""\n'))
    return F.when(F.col("deleted"), F.concat(F.lit("Tweet #"), number, F.lit(" was deleted"))).otherwise(found)


def distinct_reposters(reposts: DataFrame, ts: str = "received_at",
                       minutes: int = WINDOW_MINUTES, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct reposting accounts per post and window (HyperLogLog++
    with relative standard deviation ``rsd``; 0.02 keeps 4,096 registers per
    group, and small counts are exact up to hash collisions)."""
    w = F.window(F.col(ts), f"{minutes} minutes")
    return (reposts.groupBy(w.alias("_w"), "post_id")
            .agg(F.approx_count_distinct("user_id", rsd).alias("n_reposters"))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    "post_id", "n_reposters"))


def most_reposted(reposts: DataFrame, k: int = 10) -> DataFrame:
    """The k most reposted posts (ties by post_id) with their counts.

    Counts are combined map-side and the aggregation spills, so no task holds
    more than its share of post ids; the final top-k keeps k rows per partition.
    """
    counts = reposts.groupBy("post_id").agg(F.count(F.lit(1)).alias("est_total"))
    top = counts.orderBy(F.col("est_total").desc(), F.col("post_id").asc()).limit(k)
    w = Window.orderBy(F.col("est_total").desc(), F.col("post_id").asc())
    return top.withColumn("rank", F.row_number().over(w)).select("rank", "post_id", "est_total")
