"""What each post of a tracked account draws in its first hour, on the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybook.operators import statuses as S
from tallybook.plans.feed import tracked_table
from tallybook.session import job_dir
from tallybook.streaming.feed_stream import (batch_path, read_batches, read_feed_stream, run, stream_session,
                                             write_batch)

# Reactions count for an hour after the post, and statuses may arrive up to two hours late.
REACTION_SECONDS = 3600
LATENESS_SECONDS = 7200

# A status as it is kept: ``about`` is the post that it replies to or passes on.
STATUS_COLUMNS = ["status_id", "received_at", "msg_id", "created_at", "screen_name", "kind", "tracked", "about"]
STATUS_SCHEMA = ("status_id BIGINT, received_at TIMESTAMP, msg_id BIGINT, created_at TIMESTAMP, screen_name STRING, "
                 "kind STRING, tracked BOOLEAN, about BIGINT")
RESPONSE_SCHEMA = ("post_id BIGINT, screen_name STRING, created_at TIMESTAMP, n_reposts BIGINT, n_replies BIGINT, "
                   "first_reaction_at TIMESTAMP, batch_id BIGINT")


def statuses_in_time(feed: DataFrame, tracked_ids: DataFrame) -> DataFrame:
    """The statuses of a feed that came at most two hours after they were written."""
    decoded = S.flag_members(S.decode(feed), F.col("user_id"), tracked_ids, "tracked")
    reply = F.coalesce(S.is_reply(F.col("reply_to_status_id")), F.lit(False))
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    return (decoded.where(F.col("has_user") & F.col("status_id").isNotNull() & (delay <= LATENESS_SECONDS * 1_000_000))
            .withColumn("kind", F.when(reply, "reply").when(F.col("has_retweet"), "repost").otherwise("post"))
            .withColumn("about", F.when(reply, F.col("reply_to_status_id")).when(F.col("has_retweet"), F.col("retweeted_status_id")))
            .select(STATUS_COLUMNS))


def first_of_each(statuses: DataFrame) -> DataFrame:
    """Each status once, as it was first received."""
    first = F.min(F.struct("received_at", "msg_id", *STATUS_COLUMNS[3:]))
    return statuses.groupBy("status_id").agg(first.alias("first")).select("status_id", "first.*")


def responses(statuses: DataFrame) -> DataFrame:
    """``(post_id, screen_name, created_at, n_reposts, n_replies, first_reaction_at)`` for every post
    of a tracked account, with the reactions of other users in its first hour.

    Reactions are counted per post and second before the join, so a post that is passed on by very
    many costs 3600 rows at most.
    """
    posts = statuses.where((F.col("kind") == "post") & F.col("tracked")).select(
        F.col("status_id").alias("post_id"), "screen_name", "created_at")
    counted = (statuses.where((F.col("kind") != "post") & ~F.col("tracked") & F.col("about").isNotNull())
               .groupBy(F.col("about").alias("post_id"), F.col("created_at").alias("reacted_at"))
               .agg(F.count_if(F.col("kind") == "repost").alias("reposts"), F.count_if(F.col("kind") == "reply").alias("replies")))
    since = F.unix_micros("reacted_at") - F.unix_micros("created_at")
    early = (posts.select("post_id", "created_at").join(counted, "post_id")
             .where((since >= 0) & (since < REACTION_SECONDS * 1_000_000)).groupBy("post_id")
             .agg(F.sum("reposts").alias("n_reposts"), F.sum("replies").alias("n_replies"),
                  F.min("reacted_at").alias("first_reaction_at")))
    return posts.join(early, "post_id", "left").select(
        "post_id", "screen_name", "created_at", F.coalesce("n_reposts", F.lit(0)).alias("n_reposts"),
        F.coalesce("n_replies", F.lit(0)).alias("n_replies"), "first_reaction_at")


def post_response_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, interval: str = "60 seconds",
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      feed_glob: str = "status_feed.parquet", partitions: int | None = None) -> DataFrame | StreamingQuery:
    """Reposts and replies that each post of a tracked account draws in its first hour, also none.

    The feed is taken to come in order of arrival.  A post is final three hours after it was
    written: an hour for reactions and two for their delay.  Its row is then written under
    ``out_dir/responses``, and it and its reactions leave ``out_dir/open``, which holds the
    statuses that may still matter.  Each batch writes both in folders of its own, which a retry
    replaces.  A replay returns the rows delivered so far and those of posts still open.
    """
    spark = stream_session(spark, partitions)
    out_dir = out_dir or job_dir(spark, "post_response")
    tracked_ids = S.member_ids(tracked_table(spark, tables_dir))

    def update(batch: DataFrame, batch_id: int) -> None:
        new, latest = statuses_in_time(batch, tracked_ids), batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        if batch_id:
            new = new.unionByName(_open_statuses(spark, out_dir, batch_id - 1))
            before = spark.read.parquet(batch_path(f"{out_dir}/progress", batch_id - 1)).first()["latest"]
            latest = max((t for t in (latest, before) if t is not None), default=None)
        write_batch(spark.createDataFrame([(latest,)], "latest BIGINT"), f"{out_dir}/progress", batch_id)
        statuses = first_of_each(new).persist()
        try:
            age = F.lit(latest) - F.unix_micros("created_at")
            final = F.coalesce(age > (REACTION_SECONDS + LATENESS_SECONDS) * 1_000_000, F.lit(False))
            found = responses(statuses).where(final)
            write_batch(found, f"{out_dir}/responses", batch_id)
            done = spark.read.schema(RESPONSE_SCHEMA).parquet(batch_path(f"{out_dir}/responses", batch_id))
            write_batch(statuses.where(~final).join(done.select(F.col("post_id").alias("about")), "about", "left_anti")
                        .select(STATUS_COLUMNS), f"{out_dir}/open", batch_id)
        finally:
            statuses.unpersist()

    stream = read_feed_stream(spark, tables_dir, max_files_per_trigger, feed_glob)
    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", f"{out_dir}/_checkpoint")
    query = run(writer, available_now, interval)
    if not available_now:
        return query
    delivered = read_batches(spark, f"{out_dir}/responses", RESPONSE_SCHEMA)
    last = read_batches(spark, f"{out_dir}/progress", "latest BIGINT, batch_id BIGINT").agg(F.max("batch_id")).first()[0]
    delivered = delivered.drop("batch_id")
    return delivered if last is None else delivered.unionByName(responses(_open_statuses(spark, out_dir, last)))


def _open_statuses(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    return spark.read.schema(STATUS_SCHEMA).parquet(batch_path(f"{out_dir}/open", batch_id))
