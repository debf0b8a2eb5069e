"""Feed queries against a plain-Python reading of the same payloads, and the
worked examples for windows, running totals and window maxima."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from tallybook.operators import reposts as R
from tallybook.operators import windows as W
from tallybook.plans import feed as FP
from tallybook.session import job_dir
from tests.conftest import normalise

UTC = dt.timezone.utc


def _payload(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _python_kinds(feed, tracked):
    kinds = {}
    for m in feed:
        p = _payload(m.payload)
        if p is None:
            kinds[m.msg_id] = "malformed"
            continue
        user = p.get("user")
        if user is None:
            kinds[m.msg_id] = "no_user"
            continue
        reply = _int(p.get("in_reply_to_status_id"))
        rt = p.get("retweeted_status")
        if reply not in (None, 0):
            kinds[m.msg_id] = "reply"
        elif rt is not None and _int(user.get("id")) in tracked:
            kinds[m.msg_id] = "own_retweet"
        elif rt is not None and _int((rt.get("user") or {}).get("id")) not in tracked:
            kinds[m.msg_id] = "foreign_retweet"
        elif rt is not None:
            kinds[m.msg_id] = "retweet"
        else:
            kinds[m.msg_id] = "tweet"
    return kinds


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_case(request, spark, data_root):
    tables = os.path.join(data_root, request.param)
    feed = spark.read.parquet(f"{tables}/status_feed.parquet").collect()
    tracked = {r.user_id for r in spark.read.parquet(f"{tables}/tracked_accounts.parquet").collect()}
    return tables, feed, tracked


def test_kinds_match_python(spark, feed_case):
    tables, feed, tracked = feed_case
    got = {r.msg_id: r.kind for r in FP.classify_statuses(spark, tables).collect()}
    assert got == _python_kinds(feed, tracked)


def test_quarantine_and_routing_match_python(spark, feed_case):
    tables, feed, tracked = feed_case
    kinds = _python_kinds(feed, tracked)
    bad = {r.msg_id for r in FP.status_payload_quarantine(spark, tables).collect()}
    assert bad == {k for k, v in kinds.items() if v == "malformed"}
    routed = {(r.msg_id, r.topic, r.value) for r in FP.routed_messages(spark, tables).collect()}
    expected = set()
    for m in feed:
        p = _payload(m.payload)
        if kinds[m.msg_id] == "tweet":
            expected.add((m.msg_id, "Tweets", p["user"].get("screen_name")))
        elif kinds[m.msg_id] == "retweet":
            expected.add((m.msg_id, "Retweets", p["retweeted_status"].get("id_str")))
    assert routed == expected


def test_author_minute_counts_match_python(spark, feed_case):
    tables, feed, tracked = feed_case
    kinds = _python_kinds(feed, tracked)
    counts = Counter()
    for m in feed:
        if kinds[m.msg_id] == "tweet":
            ts = m.received_at.astimezone(UTC).replace(second=0, microsecond=0, tzinfo=None)
            counts[(ts, _payload(m.payload)["user"].get("screen_name"))] += 1
    got = {(r.window_start, r.screen_name): r.n_posts for r in FP.author_counts_1min(spark, tables).collect()}
    assert got == dict(counts)


def test_first_deliveries(spark, feed_case):
    tables, feed, _ = feed_case
    best = {}
    for m in feed:
        p = _payload(m.payload)
        if p is None or _int(p.get("id")) is None:
            continue
        key = (m.received_at, m.msg_id)
        if p["id"] not in best or key < best[p["id"]]:
            best[p["id"]] = key
    got = {r.status_id: r.msg_id for r in FP.distinct_statuses(spark, tables).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def _events(spark, rows):
    return spark.createDataFrame(
        [(dt.datetime.fromisoformat(t).replace(tzinfo=UTC), k) for t, k in rows],
        "received_at timestamp, post_id long")


def test_running_totals_and_window_max_example(spark):
    reposts = _events(spark, [("2026-01-01 00:00:10", 1), ("2026-01-01 00:00:40", 1),
                              ("2026-01-01 00:16:00", 1), ("2026-01-01 00:01:00", 2)])
    bounds = R.tick_bounds(reposts)
    totals = {(r.snapshot_at.minute + 60 * r.snapshot_at.hour, r.post_id): r.total
              for r in R.running_totals(reposts, bounds[1]).collect()}
    assert totals[(1, 1)] == 2 and (1, 2) not in totals
    assert all(totals[(m, 1)] == 2 and totals[(m, 2)] == 1 for m in range(2, 17))
    assert totals[(17, 1)] == 3 and totals[(17, 2)] == 1
    maxima = {(r.window_start.minute, r.post_id): r.max_total for r in R.window_max(reposts, bounds[1]).collect()}
    assert maxima == {(0, 1): 2, (0, 2): 1, (15, 1): 3, (15, 2): 1}


def test_window_counts_example(spark):
    # Made-up posts, some of them on a boundary; windows are half-open.
    rows = [("2026-05-09 10:00:00", "kim"), ("2026-05-09 10:00:59", "kim"), ("2026-05-09 10:01:00", "lee"),
            ("2026-05-09 10:03:30", "kim"), ("2026-05-09 10:09:59", "ola"), ("2026-05-09 10:10:00", "ola"),
            ("2026-05-09 10:12:15", "lee")]
    df = spark.createDataFrame([(dt.datetime.fromisoformat(t).replace(tzinfo=UTC), k) for t, k in rows],
                               "received_at timestamp, screen_name string")
    one = {(r.window_end.strftime("%H:%M"), r.screen_name): r.n
           for r in W.tumbling_counts(df, "received_at", "screen_name", 60, "n").collect()}
    assert one == {("10:01", "kim"): 2, ("10:02", "lee"): 1, ("10:04", "kim"): 1, ("10:10", "ola"): 1,
                   ("10:11", "ola"): 1, ("10:13", "lee"): 1}
    ten = {(r.window_end.strftime("%H:%M"), r.screen_name): r.n
           for r in W.tumbling_counts(df, "received_at", "screen_name", 600, "n").collect()}
    assert ten == {("10:10", "kim"): 3, ("10:10", "lee"): 1, ("10:10", "ola"): 1, ("10:20", "ola"): 1,
                   ("10:20", "lee"): 1}
    sliding = W.sliding_counts(df, "received_at", "screen_name", 600, 30, "n")
    direct = (df.groupBy(__import__("pyspark.sql.functions", fromlist=["window"]).window(
        "received_at", "600 seconds", "30 seconds").alias("w"), "screen_name").count())
    assert normalise([(r.window_start, r.screen_name, r.n) for r in sliding.collect()]) == normalise(
        [(r.w.start, r.screen_name, r["count"]) for r in direct.collect()])


def test_top_posts_flags_deleted(spark, small_dir):
    rows = FP.top_posts_report(spark, small_dir).collect()
    assert rows
    archive = {r.post_id for r in spark.read.parquet(f"{small_dir}/post_archive.parquet").collect()}
    for r in rows:
        assert r.deleted == (r.post_id not in archive)
        assert (r.screen_name is None) == r.deleted
        assert 1 <= r.rank <= 5


def test_positions_are_dense_and_ordered(spark, small_dir):
    out = FP.producer_log_check_job(spark, small_dir, out_dir=job_dir(spark, "log-check")).collect()
    names = [r.screen_name for r in sorted(out, key=lambda r: r.position)]
    assert [r.position for r in sorted(out, key=lambda r: r.position)] == list(range(1, len(out) + 1))
    assert names == sorted(names, key=lambda s: s.encode("utf-8"), reverse=True)


def test_log_lines_parsing(spark):
    # Made-up producer log lines in both formats plus unrelated ones.
    lines = [(1, "[INFO] 2026-03-02 04:19:27,338  p: Received tweet #9 from @alpha[1]"),
             (2, "2026-03-02 04:19:27,338 [INFO] p: Received 1 tweet from @alpha[1]"),
             (3, "[INFO] x: Received tweet #10 from someone"),
             (4, "[INFO] x: Received retweet #5 of @beta[2]'s tweet #4"),
             (5, "[INFO] x: Received tweet #11 from @we[ird[3]")]
    from tallybook.operators import logs as L
    posts = L.post_lines(spark.createDataFrame(lines, "line_id long, line string"))
    got = {r.line_id: r.screen_name for r in posts.collect()}
    assert got == {1: "alpha", 2: "alpha", 3: None, 5: "we[ird"}


def test_distinct_reposter_estimates_within_bounds(spark, mid_dir):
    from pyspark.sql import functions as F

    est = FP.approx_distinct_reposters(spark, mid_dir)
    reposts = FP.routed_reposts(spark, mid_dir)
    exact = (reposts.groupBy(F.window("received_at", "15 minutes").start.alias("window_start"), "post_id")
             .agg(F.countDistinct("user_id").alias("exact")))
    rows = est.join(exact, ["window_start", "post_id"], "full").collect()
    assert rows and all(r.n_reposters is not None and r.exact is not None for r in rows)
    within5 = sum(abs(r.n_reposters - r.exact) <= 0.05 * r.exact + 1 for r in rows)
    assert within5 >= 0.95 * len(rows)
    assert all(abs(r.n_reposters - r.exact) <= 0.15 * r.exact + 1 for r in rows)


def test_pruned_leaderboard_equals_dense_with_ties(spark):
    # Made-up reposts: many posts with equal totals so ties decide the ranks.
    rows = []
    for post in range(1, 40):
        for k in range(post % 7 + 1):
            rows.append((f"2026-01-01 0{k % 3}:{(post * 7 + k * 13) % 60:02d}:05", post))
    reposts = _events(spark, rows)
    last = R.tick_bounds(reposts)[1]
    for n in (1, 3, 10):
        dense = R.leaderboard(R.running_totals(reposts, last), n)
        pruned = R.leaderboard_from_reposts(reposts, last, n, pool_factor=1)
        assert sorted(map(tuple, dense.collect())) == sorted(map(tuple, pruned.collect()))


@pytest.mark.parametrize("query", [FP.status_kind_counts, FP.author_counts_1min, FP.repost_running_totals,
                                   FP.repost_leaderboard, FP.top_posts_report, FP.late_status_arrivals])
def test_results_do_not_depend_on_session_time_zone(spark, small_dir, query):
    from pyspark.sql import functions as F

    def instants():
        df = query(spark, small_dir)
        cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    utc = instants()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = instants()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
