"""Property tests: exact laws checked on generated inputs."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tallybook.functions.text import csv_line
from tallybook.operators import reposts as R
from tallybook.operators import windows as W
from tallybook.sources import csv_io

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))

# Text with the characters CSV quoting has to deal with.
awkward_text = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\'é&;=') + ["é", "中"]), min_size=0,
                       max_size=12)
ratings = st.floats(min_value=1.0, max_value=5.0, allow_nan=False)


@SETTINGS
@given(st.lists(st.tuples(awkward_text, awkward_text, ratings), min_size=1, max_size=25))
def test_csv_line_parses_back(spark, rows):
    df = spark.createDataFrame(rows, "asin string, title string, rating double")
    for r in df.select("asin", "title", "rating",
                       csv_line(F.col("asin"), F.col("title"), F.col("rating")).alias("line")).collect():
        fields = next(csv.reader(io.StringIO(r.line, newline="")))
        assert fields[0] == r.asin and fields[1] == r.title and float(fields[2]) == r.rating


@SETTINGS
@given(st.lists(st.tuples(awkward_text, awkward_text, ratings), min_size=1, max_size=25))
def test_csv_files_round_trip(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv"))
    df = spark.createDataFrame(rows, "asin string, title string, rating double")
    csv_io.write_csv(df, f"{path}/out", single_file=True)
    back = csv_io.read_headerless_csv(spark, f"{path}/out", "asin STRING, title STRING, rating DOUBLE")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
events = st.lists(st.tuples(st.integers(0, 4 * 3600 * 1000), st.sampled_from(["a", "b", "c"])),
                  min_size=1, max_size=40)


@SETTINGS
@given(events)
def test_sliding_counts_match_spark_windows(spark, rows):
    df = spark.createDataFrame([(base + dt.timedelta(milliseconds=ms), k) for ms, k in rows],
                               "ts timestamp, k string")
    ours = W.sliding_counts(df, "ts", "k", 600, 30, "n")
    theirs = df.groupBy(F.window("ts", "600 seconds", "30 seconds").alias("w"), "k").count()
    assert sorted((r.window_start, r.window_end, r.k, r.n) for r in ours.collect()) == sorted(
        (r.w.start, r.w.end, r.k, r["count"]) for r in theirs.collect())


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3 * 3600), st.integers(1, 4)), min_size=1, max_size=40))
def test_running_totals_match_python(spark, rows):
    df = spark.createDataFrame([(base + dt.timedelta(seconds=s), p) for s, p in rows],
                               "received_at timestamp, post_id long")
    first, last = R.tick_bounds(df)
    totals = R.running_totals(df, last).select(F.unix_seconds("snapshot_at").alias("t"), "post_id", "total")
    got = {(r.t, r.post_id): r.total for r in totals.collect()}
    want = {}
    epoch = int(base.timestamp())
    for tick in range(first, last + 60, 60):
        for post in {p for _, p in rows}:
            n = sum(1 for s, p in rows if p == post and epoch + s < tick)
            if n:
                want[(tick, post)] = n
    assert got == want
    pruned = R.leaderboard_from_reposts(df, last, 2, pool_factor=1).collect()
    dense = R.leaderboard(R.running_totals(df, last), 2).collect()
    assert sorted(map(tuple, pruned)) == sorted(map(tuple, dense))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 6 * 3600), st.integers(1, 9)), min_size=1, max_size=60),
       st.integers(1, 4))
def test_pruned_window_ranking_equals_full(spark, rows, n):
    df = spark.createDataFrame([(base + dt.timedelta(seconds=s), p) for s, p in rows],
                               "received_at timestamp, post_id long")
    archive = spark.createDataFrame([(p, f"a{p}", f"t{p}", None) for p in range(1, 9, 2)],
                                    "post_id long, screen_name string, text string, full_text string")
    last = R.tick_bounds(df)[1]
    full = R.top_posts(R.window_max(df, last), archive, n).collect()
    pruned = R.top_posts_from_reposts(df, last, archive, n).collect()
    assert sorted(map(tuple, full)) == sorted(map(tuple, pruned))
