"""Average ratings over a growing input: each delivery of reviews is read once.

The history is a table with a row for each delivery and product reviewed in it, which holds the
delivery's own count and sum and those of all deliveries so far.  A new delivery needs its own
reviews and the latest rows of its products, never the reviews of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.session import is_folder

HISTORY_SCHEMA = "asin STRING, n_new BIGINT, n_total BIGINT, sum_total DOUBLE, delivery BIGINT"


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """``(delivery, asin, n_new, n_total, rating)`` for each product of each delivery taken in."""
    return _rows(spark, history_dir).select("delivery", "asin", "n_new", "n_total",
                                            (F.col("sum_total") / F.col("n_total")).alias("rating"))


def take_in(reviews: DataFrame, history_dir: str, delivery: int) -> None:
    """Add the ``(asin, overall)`` rows of one delivery to the history.

    Deliveries are numbered in the order in which they come.  One that is delivered again
    replaces its own rows, so a retry after a failure counts nothing twice.
    """
    spark = reviews.sparkSession
    new = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("n_new"), F.sum("overall").alias("sum_new"))
    before = (_rows(spark, history_dir).where(F.col("delivery") < delivery)
              .groupBy("asin").agg(F.max(F.struct("delivery", "n_total", "sum_total")).alias("last")))
    totals = new.join(before, "asin", "left").select(
        "asin", "n_new", (F.col("n_new") + F.coalesce("last.n_total", F.lit(0))).alias("n_total"),
        (F.col("sum_new") + F.coalesce("last.sum_total", F.lit(0.0))).alias("sum_total"))
    totals.write.mode("overwrite").parquet(f"{history_dir}/delivery={delivery}")


def _rows(spark: SparkSession, history_dir: str) -> DataFrame:
    if not is_folder(spark, history_dir):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_dir)
