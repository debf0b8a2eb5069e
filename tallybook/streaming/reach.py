"""About how many people repost each tracked account, over periods of any length.

Distinct people cannot be added up over periods, but HyperLogLog sketches of them can be merged.
So the feed is read once, and kept as one small sketch per account and quarter of an hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybook.operators import statuses as S
from tallybook.operators import windows as W
from tallybook.plans.feed import tracked_table
from tallybook.session import job_dir
from tallybook.streaming.feed_stream import read_batches, read_feed_stream, run, stream_session, write_batch

QUARTER_MINUTES = 15

# Sketches have 2 ** 12 registers: 4 KB at most, with a standard error of 1.6 %.
SKETCH_BITS = 12

SKETCHES_SCHEMA = "user_id BIGINT, quarter TIMESTAMP, people BINARY, batch_id BIGINT"


def account_reach_job(spark: SparkSession, tables_dir: str, period_minutes: Sequence[int] = (60, 1440),
                      out_dir: str | None = None, interval: str = "60 seconds", available_now: bool = True,
                      max_files_per_trigger: int | None = None, feed_glob: str = "status_feed.parquet",
                      partitions: int | None = None) -> DataFrame | StreamingQuery:
    """About how many people reposted each tracked account per period:
    (period_minutes, period_start, user_id, screen_name, n_people).

    Each batch of the feed writes the sketches of its reposts under ``out_dir/sketches``; sketches
    of the same quarter of an hour from several batches are merged when they are read.  Another
    run into the same folder takes in new messages only, and :func:`reach` answers for other
    periods without reading the feed.
    """
    spark = stream_session(spark, partitions)
    out_dir = out_dir or job_dir(spark, "account_reach")
    tracked_ids = S.member_ids(tracked_table(spark, tables_dir))

    def summarise(batch: DataFrame, batch_id: int) -> None:
        reposts = S.routed_reposts(S.classify(S.with_tracking(S.decode(batch), tracked_ids)))
        quarter = W.bucket_start(F.col("received_at"), QUARTER_MINUTES * 60).alias("quarter")
        sketches = (reposts.select(F.col("retweeted_user_id").alias("account"), quarter, "user_id")
                    .groupBy("account", "quarter").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("people")))
        write_batch(sketches.withColumnRenamed("account", "user_id"), f"{out_dir}/sketches", batch_id)

    stream = read_feed_stream(spark, tables_dir, max_files_per_trigger, feed_glob)
    writer = stream.writeStream.foreachBatch(summarise).option("checkpointLocation", f"{out_dir}/_checkpoint")
    query = run(writer, available_now, interval)
    if not available_now:
        return query
    return reach(read_batches(spark, f"{out_dir}/sketches", SKETCHES_SCHEMA), tracked_table(spark, tables_dir),
                 period_minutes)


def reach(sketches: DataFrame, tracked: DataFrame, period_minutes: Sequence[int]) -> DataFrame:
    """Estimates for every period with a repost, from stored sketches alone.

    Periods are aligned to 1970-01-01 00:00 UTC and must be multiples of 15 minutes long.
    """
    if any(minutes % QUARTER_MINUTES for minutes in period_minutes):
        raise ValueError(f"periods must be multiples of {QUARTER_MINUTES} minutes: {list(period_minutes)}")
    periods = F.explode(F.array(*[F.struct(
        F.lit(minutes).cast("int").alias("period_minutes"),
        W.bucket_start(F.col("quarter"), minutes * 60).alias("period_start")) for minutes in period_minutes]))
    names = tracked.groupBy("user_id").agg(F.min("screen_name").alias("screen_name"))
    return (sketches.select("user_id", "people", periods.alias("p")).groupBy("p.period_minutes", "p.period_start", "user_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("people")).alias("n_people")).join(names, "user_id")
            .select("period_minutes", "period_start", "user_id", "screen_name", "n_people"))
