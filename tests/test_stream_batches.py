"""Streams whose batches end within a minute store what the batch queries return."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tallybook.plans import feed as FP
from tallybook.streaming import jobs as SJ

FEED = "msg_id BIGINT, received_at TIMESTAMP, payload STRING"


def _at(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-05-06T{clock}+00:00")


# Made-up messages: account 1 is tracked, its posts 70 to 72 are passed on by others.
def _post(name: str) -> str:
    return json.dumps({"id": 5, "text": "made up", "user": {"id": 9, "screen_name": name}})


def _repost(post: int) -> str:
    return json.dumps({"id": 6, "text": "made up", "user": {"id": 8, "screen_name": "reader"},
                       "retweeted_status": {"id": post, "id_str": str(post), "user": {"id": 1}}})


DELIVERIES = [
    [("08:12:05", _post("dora")), ("08:13:10", _repost(70)), ("08:14:10", _repost(71)), ("08:14:12", _post("dora")),
     ("08:14:13", _post("dora"))],
    [("08:14:40", _repost(71)), ("08:14:41", _repost(72)), ("08:14:50", _post("emil"))],
    [("08:14:58", _repost(72)), ("08:14:59", _repost(72))],
    [("08:31:00", _repost(70)), ("08:31:20", _post("emil"))],
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("deliveries"))
    spark.createDataFrame([(1, "tracked", "Tracked")], "user_id long, screen_name string, name string") \
        .write.parquet(f"{folder}/tracked_accounts.parquet")
    spark.createDataFrame([(70, "tracked", "seventy", None), (72, "tracked", "short", "long")],
                          "post_id long, screen_name string, text string, full_text string") \
        .write.parquet(f"{folder}/post_archive.parquet")
    for i, messages in enumerate(DELIVERIES):
        rows = [(10 * i + j, _at(clock), payload) for j, (clock, payload) in enumerate(messages)]
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(f"{folder}/status_feed.parquet")
        for name in os.listdir(f"{folder}/status_feed.parquet"):
            path = f"{folder}/status_feed.parquet/{name}"
            if name.endswith(".parquet") and os.path.getmtime(path) > 1_700_001_000:
                os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # the order in which the stream takes them
    return folder


def _same(a, b):
    assert sorted(map(repr, a.select(b.columns).collect())) == sorted(map(repr, b.collect()))


def test_outputs_of_cut_minutes_equal_batch_queries(spark, tables, scratch):
    report = SJ.repost_counter_job(spark, tables, out_dir=scratch, max_files_per_trigger=1)
    _same(report, FP.top_posts_report(spark, tables))
    assert len(os.listdir(f"{scratch}/state")) == len(DELIVERIES)
    snapshots = spark.read.parquet(f"{scratch}/snapshots")
    _same(snapshots.where("post_id is not null"), FP.repost_running_totals(spark, tables))
    assert snapshots.where("post_id is null").count() == 1  # 08:13, before the first repost
    _same(spark.read.parquet(f"{scratch}/leaderboard"), FP.repost_leaderboard(spark, tables))
    closed = spark.read.parquet(f"{scratch}/reports")
    _same(closed, report.where(F.col("window_end") <= F.lit(_at("08:32:00"))))
    first = closed.where(F.col("window_end") == F.lit(_at("08:15:00"))).orderBy("rank").collect()
    assert [(r.post_id, r.total, r.text, r.deleted) for r in first] == [
        (72, 3, "long", False), (71, 2, None, True), (70, 1, "seventy", False)]


def test_top_authors_rank_whole_windows(spark, tables, scratch):
    SJ.author_window_count_job(spark, tables, out_dir=scratch, max_files_per_trigger=1)
    top = spark.read.parquet(f"{scratch}/top").where(
        (F.col("window_start") == F.lit(_at("08:14:00"))) & (F.col("window_minutes") == 1))
    found = {(r.batch_id, r.rank): (r.screen_name, r.n_posts) for r in top.collect()}
    assert found == {(0, 1): ("dora", 2), (1, 1): ("dora", 2), (1, 2): ("emil", 1)}


def test_snapshots_are_written_by_all_tasks_without_being_held(spark, tmp_path, monkeypatch):
    # Made-up feed: 40 posts of the tracked account 1 are passed on once, two hours before the last message.
    folder, held = str(tmp_path), []
    spark.createDataFrame([(1, "tracked", "Tracked")], "user_id long, screen_name string, name string") \
        .write.parquet(f"{folder}/tracked_accounts.parquet")
    spark.createDataFrame([], "post_id long, screen_name string, text string, full_text string") \
        .write.parquet(f"{folder}/post_archive.parquet")
    rows = [(i, _at("08:00:10"), _repost(100 + i)) for i in range(40)] + [(99, _at("10:00:10"), _post("dora"))]
    spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{folder}/status_feed.parquet")
    persist = type(spark.range(1)).persist
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: held.append(df.count()) or persist(df, *level))
    SJ.repost_counter_job(spark, folder, out_dir=f"{folder}/out", partitions=4)
    parts = [name for name in os.listdir(f"{folder}/out/snapshots/batch_id=0") if name.endswith(".parquet")]
    assert spark.read.parquet(f"{folder}/out/snapshots").count() == 40 * 121
    assert len(parts) >= 4 and sum(held) <= 10 * 121
