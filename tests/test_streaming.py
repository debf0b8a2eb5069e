"""Streaming jobs replay to the same results as their batch forms, also when
the feed arrives in two files with a stop and restart in between."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tallybook.plans import feed as FP
from tallybook.streaming import jobs as SJ
from tests.conftest import assert_same_rows

FEED_GLOB = "status_feed_*.parquet"


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_jobs_resume_after_restart(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-case-")
    tables = f"{work}/tables"
    os.makedirs(tables)
    for name in ("tracked_accounts", "post_archive"):
        shutil.copy(f"{small_dir}/{name}.parquet", tables)
    feed = spark.read.parquet(f"{small_dir}/status_feed.parquet")
    cut = feed.approxQuantile("msg_id", [0.5], 0.0)[0]
    halves = [feed.where(F.col("msg_id") <= cut), feed.where(F.col("msg_id") > cut)]

    def deliver(i):
        halves[i].coalesce(1).write.parquet(f"{work}/part{i}")
        part = next(f for f in os.listdir(f"{work}/part{i}") if f.endswith(".parquet"))
        shutil.copy(f"{work}/part{i}/{part}", f"{tables}/status_feed_{i}.parquet")

    outs = {n: f"{work}/{n}" for n in ("route", "authors", "reposts")}

    def run_all():
        return (SJ.status_routing_job(spark, tables, out_dir=outs["route"], feed_glob=FEED_GLOB),
                SJ.author_window_count_job(spark, tables, out_dir=outs["authors"], feed_glob=FEED_GLOB),
                SJ.repost_counter_job(spark, tables, out_dir=outs["reposts"], feed_glob=FEED_GLOB))

    deliver(0)
    run_all()
    deliver(1)
    routed, counts, report = run_all()

    _same(routed, FP.routed_messages(spark, small_dir))
    batch_counts = FP.author_window_counts(FP.routed_posts(spark, small_dir))
    _same(counts.select(*batch_counts.columns), batch_counts)
    _same(report, FP.top_posts_report(spark, small_dir))
    assert len([d for d in os.listdir(f"{outs['route']}/topics") if d.startswith("batch_id=")]) == 2
    snapshots = (spark.read.parquet(f"{outs['reposts']}/snapshots").where(F.col("post_id").isNotNull())
                 .select("snapshot_at", "post_id", "total"))
    _same(snapshots, FP.repost_running_totals(spark, small_dir))
    closed = spark.read.parquet(f"{outs['reposts']}/reports").drop("batch_id")
    last_tick = snapshots.agg(F.max("snapshot_at")).first()[0]
    _same(closed, report.where(F.col("window_end") <= F.lit(last_tick)))
    assert closed.count() > 0


def test_published_topic_reads_back_as_stream(spark, small_dir):
    from tallybook.streaming.feed_stream import read_topic_stream

    out = tempfile.mkdtemp(prefix="route-")
    routed = SJ.status_routing_job(spark, small_dir, out_dir=out)
    for topic in ("Tweets", "Retweets"):
        name = f"topic_{topic.lower()}"
        query = (read_topic_stream(spark, f"{out}/published", topic).writeStream.format("memory")
                 .queryName(name).trigger(availableNow=True).start())
        query.awaitTermination()
        got = sorted(r.value for r in spark.sql(f"SELECT value FROM {name}").collect())
        assert got == sorted(r.value for r in routed.where(F.col("topic") == topic).collect())


def test_event_time_stream_counts_late_posts(spark, small_dir):
    out = tempfile.mkdtemp(prefix="event-time-")
    streamed = SJ.author_counts_event_time_stream(spark, small_dir, out_dir=out)
    _same(streamed.select("window_start", "window_end", "screen_name", "n_posts"),
          FP.author_counts_event_time(spark, small_dir))


def _feed_in_files(spark, source_dir, hours):
    """The feed of ``source_dir`` as one file per ``hours`` of arrival time,
    named in arrival order."""
    work = tempfile.mkdtemp(prefix="feed-files-")
    tables = f"{work}/tables"
    os.makedirs(tables)
    feed = spark.read.parquet(f"{source_dir}/status_feed.parquet")
    chunk = F.floor(F.unix_seconds("received_at") / (hours * 3600)).cast("long")
    feed.withColumn("chunk", chunk).write.partitionBy("chunk").parquet(f"{work}/chunks")
    names = sorted((n for n in os.listdir(f"{work}/chunks") if n.startswith("chunk=")), key=lambda n: int(n[6:]))
    for i, name in enumerate(names):
        part = next(f for f in os.listdir(f"{work}/chunks/{name}") if f.endswith(".parquet"))
        target = f"{tables}/status_feed_{name[6:]}.parquet"
        shutil.copy(f"{work}/chunks/{name}/{part}", target)
        # A file stream takes new files in modification-time order.
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    return tables


def test_event_time_watermark_keeps_late_posts(spark, mid_dir):
    tables = _feed_in_files(spark, mid_dir, 2)
    batch = FP.author_counts_event_time(spark, mid_dir)
    kept = SJ.author_counts_event_time_stream(spark, tables, out_dir=tempfile.mkdtemp(), feed_glob=FEED_GLOB,
                                              max_files_per_trigger=1)
    _same(kept.select(*batch.columns), batch)


def test_feed_table_of_part_files_and_uri_outputs(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-folder-")
    for name in ("tracked_accounts", "post_archive"):
        shutil.copy(f"{small_dir}/{name}.parquet", work)
    spark.read.parquet(f"{small_dir}/status_feed.parquet").repartition(3).write.parquet(f"{work}/status_feed.parquet")
    _same(SJ.status_routing_job(spark, work, out_dir=f"file://{work}/routed"), FP.routed_messages(spark, small_dir))
    _same(SJ.repost_counter_job(spark, work, out_dir=f"file://{work}/reposts"), FP.top_posts_report(spark, small_dir))


def test_stored_snapshots_match_sql(spark, small_dir):
    assert_same_rows(SJ.repost_snapshots(spark, small_dir), small_dir, FP.REPOST_SNAPSHOTS_SQL)
