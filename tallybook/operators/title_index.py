"""A stored index of titles, so that a search reads only the titles that may match.

Every place of a lower-cased title begins a gram of three characters; the last ones are filled up
with a mark.  So each text that a title contains is the begin of a gram, or is made of grams.
The index is stored in order of the grams, and a search reads the files' parts with one gram of
its text, the rarest by a stored count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SIZE = 3

# Ends a title; it sorts before all characters of texts but itself.
END = "\x00"

# All ASCII characters but letters and digits part the words of a title.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def grams(text: Column) -> Column:
    """The distinct grams that begin at the places of ``text``."""
    filled = F.concat(text, F.lit(END * (SIZE - 1)))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(filled, i, F.lit(SIZE))))


def inner_grams(text: Column) -> Column:
    """The distinct grams within ``text``, which has at least :data:`SIZE` characters."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - SIZE + 1, F.lit(1)))
    return F.array_distinct(F.transform(places, lambda i: F.substring(text, i, F.lit(SIZE))))


def write_index(titled: DataFrame, path: str) -> None:
    """Store ``(asin, title, rating)`` rows at the new or own folder ``path``: the titles in
    ``titles``, their grams in ``grams`` and how many titles each gram is in, in ``counts``."""
    spark = titled.sparkSession
    found = titled.where(F.length("title") > 0).select("asin", "rating", "title", F.lower("title").alias("lowered"))
    found.write.mode("overwrite").parquet(f"{path}/titles")
    titles = spark.read.parquet(f"{path}/titles").select("lowered").distinct()
    (titles.select(F.explode(grams(F.col("lowered"))).alias("gram"), "lowered")
     .repartitionByRange("gram", "lowered").sortWithinPartitions("gram")
     .write.mode("overwrite").parquet(f"{path}/grams"))
    (spark.read.parquet(f"{path}/grams").groupBy("gram").agg(F.count(F.lit(1)).alias("n")).repartitionByRange("gram")
     .sortWithinPartitions("gram").write.mode("overwrite").parquet(f"{path}/counts"))


def search(spark: SparkSession, path: str, text: str) -> DataFrame:
    """``(asin, title, rating)`` of the stored titles that contain ``text``, ignoring case."""
    titles = spark.read.parquet(f"{path}/titles")
    lowered = spark.range(1).select(F.lower(F.lit(text))).first()[0]
    if not lowered:
        return titles.select("asin", "title", "rating")
    index = spark.read.parquet(f"{path}/grams")
    if len(lowered) < SIZE:
        maybe = index.where(F.col("gram").startswith(lowered))
    else:
        own = list({lowered[i:i + SIZE] for i in range(len(lowered) - SIZE + 1)})
        counts = dict(spark.read.parquet(f"{path}/counts").where(F.col("gram").isin(own)).collect())
        maybe = index.where(F.col("gram") == min(own, key=lambda gram: (counts.get(gram, 0), gram)))
    found = maybe.where(F.col("lowered").contains(lowered)).select("lowered").distinct()
    return titles.join(found, "lowered", "left_semi").select("asin", "title", "rating")


def words_of(text: Column) -> Column:
    """The distinct words of a lower-cased text."""
    return F.filter(F.array_distinct(F.split(text, BETWEEN_WORDS)), lambda word: word != "")


def words_within(words: DataFrame) -> DataFrame:
    """``(word, within)``: each of the distinct ``words`` and the words that contain it, itself included.

    Long words look for others by their rarest gram, short ones are the begin of a gram.
    """
    places = words.select(F.explode(grams(F.col("word"))).alias("gram"), F.col("word").alias("within"))
    counts = places.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    long = (words.where(F.length("word") >= SIZE).select(F.explode(inner_grams(F.col("word"))).alias("gram"), "word")
            .join(counts, "gram").groupBy("word").agg(F.min(F.struct("n", "gram")).alias("rarest"))
            .select("word", F.col("rarest.gram").alias("gram")))
    by_gram = long.join(places, "gram").where(F.col("within").contains(F.col("word"))).select("word", "within")
    heads = places.select(F.explode(F.array(*[F.substring("gram", 1, n) for n in range(1, SIZE)])).alias("word"), "within")
    return by_gram.union(heads.join(words.where(F.length("word") < SIZE), "word").distinct())


def answers(spark: SparkSession, path: str) -> DataFrame:
    """``(word, n_products, rating)`` for every word of the stored titles: the number of products
    that a search for it finds and the mean of their ratings.

    A word holds no separator, so a title contains it exactly if one of the title's words does.
    """
    titles = spark.read.parquet(f"{path}/titles")
    pieces = titles.select("asin", "rating", F.explode(words_of(F.col("lowered"))).alias("within")).distinct()
    pairs = words_within(pieces.select(F.col("within").alias("word")).distinct())
    return (pieces.join(pairs, "within").groupBy("word", "asin").agg(F.first("rating").alias("rating"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_products"), F.avg("rating").alias("rating")))
