"""Product ratings: average per product, titles attached, keyword search.

All steps are one lazy plan.  Reviews are reduced to one row per product with a
partial (map-side) average before any join, so a product holding a large share
of all reviews costs one row per map task, not a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.text import contains_word, csv_line, first_segment


def average_rating(reviews: DataFrame, key: str = "asin", value: str = "overall") -> DataFrame:
    """(asin, rating): unrounded mean of ``value`` per ``key``."""
    return reviews.groupBy(key).agg(F.avg(value).alias("rating"))


def attach_titles(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """(asin, title, rating), one row per title row whose asin has a rating.

    An asin on several title rows gives one row per title row.  The join side
    is chosen by Spark from the actual sizes (broadcast below the threshold,
    sort-merge above it).
    """
    return (titles.select("asin", "title")
            .join(ratings.select("asin", "rating"), "asin", "inner")
            .select("asin", "title", "rating"))


def one_title_per_product(titles: DataFrame) -> DataFrame:
    """(asin, title) with the smallest title in binary code-point order."""
    return titles.groupBy("asin").agg(F.min("title").alias("title"))


def search_titles(named: DataFrame, word: str, first_segment_only: bool = False,
                  title_col: str = "title") -> DataFrame:
    """Rows whose title contains ``word`` as a literal, case-insensitive substring.

    With ``first_segment_only`` only the text before the title's first comma is
    searched; the row keeps its full title either way.
    """
    title = F.col(title_col)
    searched = first_segment(title) if first_segment_only else title
    return named.where(contains_word(searched, word))


def with_csv_line(named: DataFrame) -> DataFrame:
    """Adds ``line``: the RFC 4180 record ``asin,title,rating``."""
    return named.withColumn("line", csv_line(F.col("asin"), F.col("title"), F.col("rating")))


def rate_categories(reviews: DataFrame, categories: DataFrame) -> DataFrame:
    """(category, n_products, n_reviews, rating) over the products that have a review.

    ``categories`` is ``(asin, category)``; a pair counts once however often it occurs.
    Reviews are summed up per product first, so the join sees one row for each."""
    per_product = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("total"))
    return (categories.distinct().join(per_product, "asin").groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_products"), F.sum("n").alias("n_reviews"),
                 (F.sum("total") / F.sum("n")).alias("rating")))


def better_alternatives(reviews: DataFrame, bought: DataFrame, titles: DataFrame, least_gain: float = 1e-9) -> DataFrame:
    """(asin, rating, alternative_asin, alternative_title, alternative_rating, alternative_reviews)
    for each rated product and each one that its buyers also bought and that is rated higher.

    ``bought`` is ``(asin, other)``; a pair counts once however often it occurs.  Of several
    ``titles`` of a product the smallest is taken.  Reviews are averaged per product before the
    joins, and titles are looked up last, for the rows that are left.
    """
    rated = reviews.groupBy("asin").agg(F.avg("overall").alias("rating"), F.count(F.lit(1)).alias("n"))
    pairs = bought.where(F.col("asin") != F.col("other")).distinct().join(rated.drop("n"), "asin")
    others = rated.toDF("other", "alternative_rating", "alternative_reviews")
    better = pairs.join(others, "other").where(F.col("alternative_rating") > F.col("rating") + least_gain)
    return (better.join(one_title_per_product(titles).toDF("other", "alternative_title"), "other", "left")
            .select("asin", "rating", F.col("other").alias("alternative_asin"), "alternative_title",
                    "alternative_rating", "alternative_reviews"))
