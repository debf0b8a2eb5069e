"""Author peaks and account reach: replayed in parts, they equal a reading of the whole feed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallybook.plans import feed as FP
from tallybook.streaming import reach as R
from tallybook.streaming import responses as P
from tallybook.streaming import sliding as SL
from tests.conftest import assert_same_rows, duck_rows, normalise


@pytest.fixture()
def parts(spark, mid_dir, tmp_path):
    """A function that delivers the n-th third of the feed to a folder of tables."""
    tables = str(tmp_path / "tables")
    spark.read.parquet(f"{mid_dir}/tracked_accounts.parquet").write.parquet(f"{tables}/tracked_accounts.parquet")
    feed = spark.read.parquet(f"{mid_dir}/status_feed.parquet")

    def deliver(n: int) -> str:
        part = feed.where(F.pmod(F.xxhash64("msg_id"), F.lit(3)) == n)
        part.coalesce(1).write.mode("append").parquet(f"{tables}/status_feed.parquet")
        return tables

    return deliver


def test_peaks_after_restarts_equal_the_batch_counts(spark, mid_dir, parts, scratch):
    for n in range(3):
        peaks = SL.author_peak_job(spark, parts(n), scratch)
    counts = SL.final_counts(spark, scratch)
    assert_same_rows(counts.select("window_minutes", "window_start", "window_end", "screen_name", "n_posts"),
                     mid_dir, FP.AUTHOR_COUNTS_SLIDING_SQL)
    assert_same_rows(peaks, mid_dir, SL.BUSIEST_WINDOWS_SQL.format(counts=FP.AUTHOR_COUNTS_SLIDING_SQL))


REACH_SQL = """
WITH m AS (SELECT received_at, try_cast(payload AS JSON) AS j FROM status_feed),
r AS (
  SELECT received_at, CAST(j->>'$.user.id' AS BIGINT) AS person, CAST(j->>'$.retweeted_status.user.id' AS BIGINT) AS account
  FROM m WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.user') = 'OBJECT'
    AND coalesce(CAST(j->>'$.in_reply_to_status_id' AS BIGINT), 0) = 0 AND json_type(j, '$.retweeted_status') = 'OBJECT')
SELECT p.m AS period_minutes, time_bucket(INTERVAL 1 MINUTE * p.m, received_at, TIMESTAMP '1970-01-01') AS period_start,
       r.account, t.screen_name, count(DISTINCT person) AS n
FROM r JOIN tracked_accounts t ON t.user_id = r.account, (VALUES (60), (1440), (15)) p(m)
WHERE person NOT IN (SELECT user_id FROM tracked_accounts) GROUP BY ALL
"""


def test_reach_of_any_period_comes_from_stored_sketches(spark, mid_dir, parts, scratch):
    for n in range(3):
        found = R.account_reach_job(spark, parts(n), (60, 1440, 15), scratch)
    assert found.columns == ["period_minutes", "period_start", "user_id", "screen_name", "n_people"]
    exact = {row[:4]: row[4] for row in normalise(duck_rows(mid_dir, REACH_SQL)[1])}
    got = {row[:4]: row[4] for row in normalise(found.collect())}
    assert len(exact) > 500 and got.keys() == exact.keys()
    error = [abs(got[key] - n) for key, n in exact.items()]
    assert all(e <= 0.15 * n + 1 for e, n in zip(error, exact.values()))
    assert sum(e <= 0.05 * n + 1 for e, n in zip(error, exact.values())) >= 0.95 * len(exact)


def test_periods_are_whole_quarters(spark, scratch):
    none = spark.createDataFrame([], "user_id long, quarter timestamp, people binary")
    tracked = spark.createDataFrame([(1, "a")], "user_id long, screen_name string")
    assert R.reach(none, tracked, [30]).count() == 0
    with pytest.raises(ValueError, match="multiples of 15"):
        R.reach(none, tracked, [20])


def test_the_earliest_of_equal_peaks_counts(spark):
    at = [dt.datetime(2025, 1, 1, 8, minute, tzinfo=dt.timezone.utc) for minute in range(4)]
    counts = spark.createDataFrame(
        [(1, at[2], at[3], "a", 5), (1, at[1], at[2], "a", 5), (1, at[0], at[1], "a", 4), (1, at[0], at[1], "b", 1)],
        "window_minutes int, window_start timestamp, window_end timestamp, screen_name string, n_posts long")
    peaks = {r.screen_name: r for r in SL.busiest_windows(counts).collect()}
    assert peaks["a"].n_posts == 5 and peaks["a"].window_end - peaks["a"].window_start == dt.timedelta(minutes=1)
    assert counts.where(F.col("window_start") == F.lit(peaks["a"].window_start)).first().n_posts == 5
    assert spark.range(1).select(F.minute(F.lit(peaks["a"].window_start))).first()[0] == 1


def test_post_responses_match_sql_at_once_and_in_parts(spark, mid_dir, tmp_path, scratch):
    assert_same_rows(P.post_response_job(spark, mid_dir), mid_dir, FP.POST_RESPONSES_SQL)
    tables = str(tmp_path / "tables")
    spark.read.parquet(f"{mid_dir}/tracked_accounts.parquet").write.parquet(f"{tables}/tracked_accounts.parquet")
    feed = spark.read.parquet(f"{mid_dir}/status_feed.parquet")
    hour = F.floor(F.unix_seconds("received_at") / 3600)
    first = feed.agg(F.min(hour)).first()[0]
    for begin, end in ((0, 20), (20, 21), (21, 22), (22, 50), (50, 999)):  # in order of arrival
        part = feed.where((hour >= first + begin) & (hour < first + end))
        part.coalesce(1).write.mode("append").parquet(f"{tables}/status_feed.parquet")
        found = P.post_response_job(spark, tables, scratch)
    assert_same_rows(found, mid_dir, FP.POST_RESPONSES_SQL)
    delivered = spark.read.parquet(f"{scratch}/responses")
    assert delivered.select("batch_id").distinct().count() >= 4 and 0 < delivered.count() < found.count()
    oldest = spark.read.parquet(f"{scratch}/open/batch_id=4").agg(F.min("created_at")).first()[0]
    assert oldest >= feed.agg(F.max("received_at")).first()[0] - dt.timedelta(hours=3)
