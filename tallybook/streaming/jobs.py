"""The three feed jobs as streams: routing, author window counts and the repost
counter.  With ``available_now=True`` each replays what is there and returns its
final result as a DataFrame; otherwise it starts the stream on its trigger
interval and returns the running :class:`StreamingQuery`.  Each runs in a child
session whose shuffle width is ``partitions`` (see ``stream_session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybook.operators import reposts as R
from tallybook.operators import statuses as S
from tallybook.operators import windows as W
from tallybook.plans.feed import tracked_table
from tallybook.session import is_folder, job_dir
from tallybook.streaming.feed_stream import (batch_path, read_batches, read_feed_stream, run, stream_session,
                                             write_batch)
from tallybook.tables import load_table

ROUTED_SCHEMA = "msg_id BIGINT, received_at TIMESTAMP, topic STRING, value STRING, batch_id BIGINT"


def status_routing_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       available_now: bool = True, kafka_servers: str | None = None,
                       max_files_per_trigger: int | None = None,
                       feed_glob: str = "status_feed.parquet",
                       partitions: int | None = None) -> DataFrame | StreamingQuery:
    """Classify every message of the feed stream and publish plain posts
    (``Tweets`` <- screen name) and routed reposts (``Retweets`` <- original id).

    Per micro-batch: each routed value is published as a UTF-8 text line
    under ``out_dir/published/.../topic=<topic>`` (and, with ``kafka_servers``,
    to the Kafka topic of that name), the routed rows are kept with their
    message ids under ``out_dir/topics``, plain posts by
    untracked authors to ``out_dir/unknown_authors``, every other message with
    its kind to ``out_dir/dropped`` and malformed payloads to
    ``out_dir/malformed``.  Progress is checkpointed under ``out_dir/_checkpoint``.
    """
    spark = stream_session(spark, partitions)
    out_dir = out_dir or job_dir(spark, "status_routing")
    tracked_ids = S.member_ids(tracked_table(spark, tables_dir))

    def publish(batch: DataFrame, batch_id: int) -> None:
        classified = S.classify(S.with_tracking(S.decode(batch), tracked_ids)).persist()
        try:
            routed = S.route(classified).select("msg_id", "received_at", "topic", "value")
            if kafka_servers:
                (routed.select("topic", F.encode("value", "UTF-8").alias("value"))
                 .write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save())
            write_batch(routed, f"{out_dir}/topics", batch_id)
            (routed.select("topic", "value").write.mode("overwrite").partitionBy("topic")
             .option("encoding", "UTF-8").text(f"{out_dir}/published/batch_id={batch_id}"))
            write_batch(S.unknown_authors(classified).select("msg_id", "user_id", "screen_name"),
                        f"{out_dir}/unknown_authors", batch_id)
            write_batch(classified.where(~F.col("kind").isin(S.TWEET, S.RETWEET))
                        .select("msg_id", "received_at", "kind"), f"{out_dir}/dropped", batch_id)
            write_batch(classified.where(F.col("kind") == S.MALFORMED)
                        .select("msg_id", "received_at", "payload"), f"{out_dir}/malformed", batch_id)
        finally:
            classified.unpersist()

    stream = read_feed_stream(spark, tables_dir, max_files_per_trigger, feed_glob)
    writer = (stream.writeStream.foreachBatch(publish)
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    query = run(writer, available_now, "1 second")
    if not available_now:
        return query
    return read_batches(spark, f"{out_dir}/topics", ROUTED_SCHEMA).drop("batch_id")


COUNTS_SCHEMA = ("window_minutes INT, window_start TIMESTAMP, window_end TIMESTAMP, "
                 "screen_name STRING, n_posts BIGINT, batch_id BIGINT")
TOP_SCHEMA = ("window_minutes INT, window_start TIMESTAMP, window_end TIMESTAMP, screen_name STRING, "
              "n_posts BIGINT, rank INT, hour BIGINT, batch_id BIGINT")


def _window_keys(posts: DataFrame, sizes_minutes, time_col: str = "received_at") -> DataFrame:
    """One row per (post, window size) with that size's tumbling window."""
    keys = F.array(*[F.struct(F.lit(m).cast("int").alias("window_minutes"),
                              W.bucket_start(F.col(time_col), m * 60).alias("start"),
                              F.lit(m * 60).alias("seconds"))
                     for m in sizes_minutes])
    return (posts.select(F.explode(keys).alias("k"), "screen_name")
            .select("k.window_minutes", F.col("k.start").alias("window_start"),
                    F.timestamp_seconds(F.unix_seconds("k.start") + F.col("k.seconds")).alias("window_end"),
                    "screen_name"))


def author_window_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            sizes_minutes=(1, 10), top_n: int = 100, interval: str = "30 seconds",
                            lateness_seconds: int | None = None, available_now: bool = True,
                            max_files_per_trigger: int | None = None,
                            feed_glob: str = "status_feed.parquet",
                            time_col: str = "received_at",
                            partitions: int | None = None, show_rows: int = 0) -> DataFrame | StreamingQuery:
    """Count plain posts per author in tumbling 1- and 10-minute windows of
    arrival time (or, with ``time_col='created_at'``, of creation time),
    updating every ``interval``.

    One streaming aggregation keeps the counts of both window sizes as state;
    each trigger's changed counts are written under ``out_dir/updates`` and the
    top ``top_n`` of all authors in each changed window under ``out_dir/top``, by the
    window's hour and the batch; a window's latest batch there is its current top.  The
    final count of a key is its latest update.  Without ``lateness_seconds`` no
    late arrival is ever dropped and state is kept for every window; with it,
    the watermark trails the latest window start by that lateness plus the
    largest window size and the state of older windows is released.  A post
    later than that may still count when its window had no state left, and
    is ignored when the window's earlier count is larger: the final count is
    the largest update of each window.  With ``show_rows`` each trigger also
    prints that many of its top rows to the console.
    """
    spark = stream_session(spark, partitions)
    out_dir = out_dir or job_dir(spark, "author_window_counts")
    posts = S.plain_posts(S.decode(read_feed_stream(spark, tables_dir, max_files_per_trigger, feed_glob)))
    keyed = _window_keys(posts.where(F.col(time_col).isNotNull()), sizes_minutes, time_col)
    if lateness_seconds is not None:
        delay = lateness_seconds + 60 * max(sizes_minutes)
        keyed = keyed.withWatermark("window_start", f"{delay} seconds")
    counts = (keyed.groupBy("window_minutes", "window_start", "window_end", "screen_name")
              .agg(F.count(F.lit(1)).alias("n_posts")))

    def earlier_tops(changed: DataFrame, batch_id: int) -> DataFrame | None:
        """Top authors that earlier batches found for the windows in ``changed``;
        only the folders of these windows' hours are listed and read."""
        hours = [row["hour"] for row in changed.select("hour").distinct().collect()] if batch_id else []
        paths = [path for path in (f"{out_dir}/top/hour={hour}" for hour in hours) if is_folder(spark, path)]
        if not paths:
            return None
        tops = spark.read.schema(TOP_SCHEMA).option("basePath", f"{out_dir}/top").parquet(*paths)
        return (tops.where(F.col("batch_id") < batch_id)
                .join(changed.select("window_minutes", "window_start"), ["window_minutes", "window_start"], "left_semi")
                .select(changed.columns))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/updates", batch_id)
        changed = (spark.read.schema(COUNTS_SCHEMA).parquet(batch_path(f"{out_dir}/updates", batch_id))
                   .drop("batch_id").withColumn("hour", F.floor(F.unix_seconds("window_start") / 3600)))
        # Counts only grow: an author who neither changed nor was among the top is not now.
        before = earlier_tops(changed, batch_id)
        known = changed if before is None else (
            changed.unionByName(before).groupBy(*[c for c in changed.columns if c != "n_posts"])
            .agg(F.max("n_posts").alias("n_posts")))
        ranked = W.top_n_per_window(known.withColumn("_w", F.struct("window_minutes", "window_start")),
                                    "_w", "n_posts", "screen_name", top_n).drop("_w")
        (ranked.withColumn("batch_id", F.lit(batch_id)).repartition("hour")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour", "batch_id").parquet(f"{out_dir}/top"))
        if show_rows:
            (ranked.drop("hour").orderBy("window_minutes", "window_start", "rank")
             .show(show_rows, truncate=False))

    writer = (counts.writeStream.outputMode("update").foreachBatch(emit)
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    query = run(writer, available_now, interval)
    if not available_now:
        return query
    updates = read_batches(spark, f"{out_dir}/updates", COUNTS_SCHEMA)
    # Counts only grow, so a key's latest update is its largest.
    return (updates.groupBy("window_minutes", "window_start", "window_end", "screen_name")
            .agg(F.max("n_posts").alias("n_posts")))


INCREMENTS_SCHEMA = "post_id BIGINT, tick TIMESTAMP, n BIGINT, batch_id BIGINT"
PROGRESS_SCHEMA = "last_minute BIGINT, batch_id BIGINT"
STATE_SCHEMA = "post_id BIGINT, total BIGINT"
SNAPSHOTS_SCHEMA = "snapshot_at TIMESTAMP, post_id BIGINT, total BIGINT, batch_id BIGINT"


def author_counts_event_time_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                    lateness_seconds: int = 7200, **options) -> DataFrame | StreamingQuery:
    """Plain posts per author in 1-minute windows of creation time, as a stream.

    The watermark trails the latest window seen by ``lateness_seconds`` (plus
    the window size), so a post delivered up to that long after it was written
    is still counted, while the state of older windows is released.  The feed
    delivers posts at most 90 minutes late, hence the default of two hours.
    """
    out_dir = out_dir or job_dir(spark, "author_counts_event_time")
    result = author_window_count_job(spark, tables_dir, out_dir=out_dir, sizes_minutes=(1,),
                                     lateness_seconds=lateness_seconds, time_col="created_at", **options)
    if isinstance(result, StreamingQuery):
        return result
    return result.drop("window_minutes")


def repost_counter_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       top_n: int = 10, report_n: int = 5, interval: str = "60 seconds",
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       feed_glob: str = "status_feed.parquet",
                       partitions: int | None = None, show_rows: int = 0) -> DataFrame | StreamingQuery:
    """Running repost totals per tracked post with minute snapshots, a
    leaderboard every minute and the 15-minute top-posts report.

    Per micro-batch: the routed reposts are reduced to per-(post, minute)
    increments (``out_dir/increments``).  The totals of the batch's ticks are the
    previous batch's per-post totals (``out_dir/state``) plus these increments, so
    a batch costs the number of posts plus its own rows, never the whole history.
    They are written under ``out_dir/snapshots`` (one ``snapshot_at`` per tick with
    every post's total; a tick before any repost has one row, a null post with total 0) with the top
    ``top_n`` per tick under ``out_dir/leaderboard``; each 15-minute window that ends
    gets its top ``report_n`` posts, with authors and texts from ``post_archive`` and
    deleted posts flagged, under ``out_dir/reports``.

    Every output sits in a folder named by the batch id and is replaced when the
    batch is retried.  A batch may end within a minute, so what belongs to its last
    tick goes to the next batch's folder: that batch counts the tick again, with the
    rest of the minute, and replaces it.  Batches are taken to come in order of
    arrival; a repost older than the previous batch's last minute first counts at that
    batch's last tick.

    A replay returns the report of every window, the last one ranked at the final
    tick; it holds for any order of batches.  With ``show_rows`` each batch prints that
    many rows of its latest leaderboard and of its reports to the console.
    """
    spark = stream_session(spark, partitions)
    out_dir = out_dir or job_dir(spark, "repost_counter")
    tracked_ids = S.member_ids(tracked_table(spark, tables_dir))
    archive = load_table(spark, tables_dir, "post_archive").select("post_id", "screen_name", "text", "full_text")

    def update(batch: DataFrame, batch_id: int) -> None:
        reposts = S.routed_reposts(S.classify(S.with_tracking(S.decode(batch), tracked_ids)))
        write_batch(R.minute_increments(reposts), f"{out_dir}/increments", batch_id)
        incs = (spark.read.schema(INCREMENTS_SCHEMA).parquet(batch_path(f"{out_dir}/increments", batch_id))
                .where(F.col("tick").isNotNull()).select("post_id", "tick", "n"))
        low, high = batch.agg(R.epoch_minute(F.min("received_at")), R.epoch_minute(F.max("received_at"))).first()
        prior, before = spark.createDataFrame([], STATE_SCHEMA), None
        if batch_id:
            prior = spark.read.schema(STATE_SCHEMA).parquet(batch_path(f"{out_dir}/state", batch_id - 1))
            before = spark.read.parquet(batch_path(f"{out_dir}/progress", batch_id - 1)).first()["last_minute"]
        minutes = [m for m in (before, high) if m is not None]
        last_minute = max(minutes, default=None)
        write_batch(spark.createDataFrame([(last_minute,)], "last_minute BIGINT"), f"{out_dir}/progress", batch_id)
        if last_minute is None:
            write_batch(prior, f"{out_dir}/state", batch_id)
            return
        # The previous batch's last tick is counted again: its minute may have gone on.
        first_tick = (low if before is None else before) + 60
        last_tick = last_minute + 60
        start = F.timestamp_seconds(F.lit(first_tick))
        # Dealt out by number: these few rows are about to become one for every post and minute.
        slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
        combined = (prior.select("post_id", start.alias("tick"), F.col("total").alias("n"))
                    .unionByName(incs.withColumn("tick", F.greatest("tick", start)))
                    .repartition(slots, "post_id").groupBy("post_id", "tick").agg(F.sum("n").alias("n")))
        at_last = F.timestamp_seconds(F.lit(last_tick))
        latest = combined.groupBy("post_id").agg(F.sum("n").cast("bigint").alias("total"))
        write_batch(latest, f"{out_dir}/state", batch_id)
        # Totals are written as they are made: there is a row for every post and minute.
        earlier = (R.dense_running_sum(combined.where(F.col("tick") < at_last), "tick", last_tick - 60, "1 MINUTE", "total")
                   .withColumnRenamed("tick", "snapshot_at"))
        # Minutes before any post has a total get one marker row (null post).
        counted_from = combined.agg(F.unix_seconds(F.min("tick"))).first()[0]
        empty = (spark.range(first_tick, last_tick + 60 if counted_from is None else counted_from, 60)
                 .select(F.timestamp_seconds("id").alias("snapshot_at"), F.lit(None).cast("bigint").alias("post_id"),
                         F.lit(0).cast("bigint").alias("total")))
        write_batch(earlier.unionByName(empty.where(F.col("snapshot_at") < at_last)), f"{out_dir}/snapshots", batch_id)
        write_batch(latest.withColumn("snapshot_at", at_last).unionByName(empty.where(F.col("snapshot_at") == at_last)),
                    f"{out_dir}/snapshots", batch_id + 1)

        def write_ticks(rows: DataFrame, name: str, tick_col: str) -> None:
            write_batch(rows.where(F.col(tick_col) < at_last), f"{out_dir}/{name}", batch_id)
            write_batch(rows.where(F.col(tick_col) == at_last), f"{out_dir}/{name}", batch_id + 1)

        # The best of each tick serve both the leaderboard and the reports.
        ranked = (R.top_running_totals(combined, "tick", last_tick, 60, max(top_n, report_n))
                  .select(F.col("tick").alias("snapshot_at"), "rank", "post_id", "total").persist())
        try:
            leaders = ranked.where(F.col("rank") <= top_n)
            write_ticks(leaders, "leaderboard", "snapshot_at")
            if show_rows:
                leaders.where(F.col("snapshot_at") == at_last).orderBy("rank").show(show_rows)
            # Every 15-minute boundary among the ticks closes a window: its report
            # ranks the totals at that tick.
            span = R.WINDOW_MINUTES * 60
            if last_tick // span * span >= first_tick:
                closing = ranked.where((F.unix_seconds("snapshot_at") % span == 0) & (F.col("rank") <= report_n)).select(
                    F.timestamp_seconds(F.unix_seconds("snapshot_at") - span).alias("window_start"),
                    F.col("snapshot_at").alias("window_end"), "rank", "post_id", F.col("total").alias("max_total"))
                report = R.with_archive(closing, archive)
                write_ticks(report, "reports", "window_end")
                if show_rows:
                    report.orderBy("window_start", "rank").show(show_rows, truncate=False)
        finally:
            ranked.unpersist()

    stream = read_feed_stream(spark, tables_dir, max_files_per_trigger, feed_glob)
    writer = (stream.writeStream.foreachBatch(update)
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    query = run(writer, available_now, interval)
    if not available_now:
        return query
    last_minute = (read_batches(spark, f"{out_dir}/progress", PROGRESS_SCHEMA)
                   .agg(F.max("last_minute")).first()[0])
    if last_minute is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, rank int, "
                                         "post_id bigint, total bigint, screen_name string, text string, "
                                         "deleted boolean")
    last_tick = last_minute + 60
    incs = read_batches(spark, f"{out_dir}/increments", INCREMENTS_SCHEMA).drop("batch_id")
    # Each increment stands for n reposts that first count at its tick; their
    # 15-minute window is that of the minute before the tick.
    counted = incs.select("post_id", (F.col("tick") - F.expr("INTERVAL 1 MINUTE")).alias("received_at"), "n")
    return R.top_posts_from_reposts(counted, last_tick, archive, report_n, count_col="n")


def repost_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The snapshots that :func:`repost_counter_job` stores in a replay of the feed:
    ``(snapshot_at, post_id, total)``, with a null post where there is none yet."""
    out_dir = out_dir or job_dir(spark, "repost_snapshots")
    repost_counter_job(spark, tables_dir, out_dir, max_files_per_trigger=max_files_per_trigger)
    return read_batches(spark, f"{out_dir}/snapshots", SNAPSHOTS_SCHEMA).drop("batch_id")


def compare_author_counts(one: DataFrame, other: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Counts of two runs of :func:`author_window_count_job` side by side, in columns with
    these names; 0 where a run has no such window and author."""
    keys = ["window_minutes", "window_start", "window_end", "screen_name"]
    both = [run.select(*keys, *[(F.col("n_posts") if i == k else F.lit(0)).cast("bigint").alias(name)
                                for k, name in enumerate(names)]) for i, run in enumerate((one, other))]
    return both[0].unionByName(both[1]).groupBy(*keys).agg(*[F.sum(name).alias(name) for name in names])
