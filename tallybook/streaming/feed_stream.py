"""Status feed as a stream, and helpers for idempotent micro-batch outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.session import is_folder

FEED_SCHEMA = "msg_id BIGINT, received_at TIMESTAMP, payload STRING"


def read_feed_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                     file_name: str = "status_feed.parquet") -> DataFrame:
    """The ``status_feed`` Parquet table in ``tables_dir`` as a stream.

    A table stored as a folder of part files is streamed itself.  A single file is
    found in ``tables_dir`` by its name, which may hold wildcards, since a file source
    needs a folder.  New files are picked up as they appear.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = f"{tables_dir.rstrip('/')}/{file_name}"
    if "*" not in file_name and is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", file_name).parquet(tables_dir)


def stream_session(spark: SparkSession, partitions: int | None = None) -> SparkSession:
    """A child session for one streaming job, sharing the cluster and caches.

    Adaptive execution does not re-plan streaming micro-batches, so their
    shuffle width (and the number of state-store partitions, fixed at a
    query's first start) comes from ``spark.sql.shuffle.partitions``.  The
    child session sets it to ``partitions`` (default: one per task slot)
    without touching the caller's settings.
    """
    child = spark.newSession()
    child.conf.set("spark.sql.shuffle.partitions",
                   str(partitions or max(1, spark.sparkContext.defaultParallelism)))
    return child


def batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


def write_batch(df: DataFrame, base: str, batch_id: int, fmt: str = "parquet") -> None:
    """Writes one micro-batch's rows under ``base/batch_id=<id>``, replacing an
    earlier attempt of the same batch."""
    df.write.mode("overwrite").format(fmt).save(batch_path(base, batch_id))


def read_batches(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """All micro-batch outputs under ``base`` with their ``batch_id`` (empty
    when none were written); ``schema`` includes ``batch_id BIGINT``."""
    if not is_folder(spark, base):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(base)


def run(writer, available_now: bool, interval: str):
    """Starts a stream writer and, for a replay, waits for it to finish."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=interval).start()


def read_topic_stream(spark: SparkSession, published_dir: str, topic: str,
                      kafka_servers: str | None = None) -> DataFrame:
    """Messages of one routed topic as a stream of ``value`` strings.

    Reads the per-topic text files the routing job publishes under
    ``published_dir``, or, with ``kafka_servers``, the Kafka topic itself
    (message values decoded as UTF-8).
    """
    if kafka_servers:
        return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                .option("subscribe", topic).load()
                .select(F.col("value").cast("string").alias("value"), F.col("timestamp").alias("ts")))
    return (spark.readStream.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.txt").text(published_dir)
            .where(F.input_file_name().contains(f"/topic={topic}/"))
            .select("value"))
