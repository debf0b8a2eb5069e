"""Product search jobs: average review rating per product, titles attached,
titles searched for a word, results written as headerless CSV.

The three stages can run as separate jobs linked by CSV files, or as one plan
(``product_rating_search_job``) with no intermediate files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.functions.literals import record_categories, record_purchases
from tallybook.operators import products as P
from tallybook.operators import rating_history, title_index
from tallybook.session import job_dir
from tallybook.sources import csv_io
from tallybook.sources.product_meta import decode_meta, meta_rejects, product_titles
from tallybook.sources.reviews import check_reviews, review_rejects, valid_reviews
from tallybook.tables import load_table

DEFAULT_WORD = "case"

AVG_RATING_SCHEMA = "asin STRING, rating DOUBLE"
NAMED_RATING_SCHEMA = "asin STRING, title STRING, rating DOUBLE"


def _review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "review_lines").select("line_id", "line")


def _product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "product_lines").select("line_id", "line")


def _checked_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews checked once and kept on disk for the two outputs (ratings and
    rejects); the raw line is kept only on rejected rows."""
    checked = check_reviews(_review_lines(spark, tables_dir))
    return (checked.select("line_id", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
                           "asin", "overall", "reason")
            .persist(StorageLevel.DISK_ONLY))


def _decoded_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = decode_meta(_product_lines(spark, tables_dir))
    return (decoded.select("line_id", F.when(~F.col("parsed"), F.col("line")).alias("line"),
                           "parsed", "asin", "title")
            .persist(StorageLevel.DISK_ONLY))


def _ratings_from(checked: DataFrame) -> DataFrame:
    return P.average_rating(checked.where(F.col("reason").isNull()).select("asin", "overall"))


def _titles_from(decoded: DataFrame) -> DataFrame:
    return (decoded.where(F.col("parsed") & (F.length("asin") > 0) & (F.length("title") > 0))
            .select("line_id", "asin", "title"))


def _write_rejects(checked: DataFrame, decoded: DataFrame | None, out_dir: str) -> None:
    if checked is not None:
        (checked.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
         .write.mode("overwrite").parquet(f"{out_dir}/review_rejects"))
    if decoded is not None:
        (decoded.where(~F.col("parsed")).select("line_id", "line")
         .write.mode("overwrite").parquet(f"{out_dir}/meta_rejects"))


# ---------------------------------------------------------------------------
# Single-step queries


def review_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid review line with the first check it fails."""
    return review_rejects(_review_lines(spark, tables_dir)).select("line_id", "line", "reason")


def product_titles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, asin, title) for metadata lines with a non-empty asin and title."""
    return product_titles(_product_lines(spark, tables_dir)).select("line_id", "asin", "title")


def product_meta_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata lines that are neither a Python dict literal nor a JSON object."""
    return meta_rejects(_product_lines(spark, tables_dir)).select("line_id", "line")


def titled_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(asin, title, rating) per kept metadata line whose asin has a rating."""
    ratings = P.average_rating(valid_reviews(_review_lines(spark, tables_dir)))
    titles = product_titles(_product_lines(spark, tables_dir))
    return P.attach_titles(ratings, titles)


def title_search_first_segment(spark: SparkSession, tables_dir: str,
                               word: str = DEFAULT_WORD) -> DataFrame:
    """Search matching only the title text before its first comma."""
    return P.search_titles(titled_ratings(spark, tables_dir), word, first_segment_only=True)


def unique_titled_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per rated product, with its smallest title in code-point order."""
    ratings = P.average_rating(valid_reviews(_review_lines(spark, tables_dir)))
    titles = P.one_title_per_product(product_titles(_product_lines(spark, tables_dir)))
    return P.attach_titles(ratings, titles)


def titled_rating_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titled ratings with their RFC 4180 CSV record in ``line``."""
    return P.with_csv_line(titled_ratings(spark, tables_dir))


# ---------------------------------------------------------------------------
# Jobs with file outputs


class InvalidReviewLines(ValueError):
    """Raised by a strict run when review lines fail validation."""


def product_average_rating_job(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Job 1: mean rating per product, written as headerless CSV ``asin,rating``.

    Invalid review lines are set aside with their reason under
    ``out_dir/review_rejects``; the ratings go to ``out_dir/avg_rating``.  With
    ``strict`` the job stops after writing the rejects if there are any.
    """
    out_dir = out_dir or job_dir(spark, "product_average_rating")
    checked = _checked_reviews(spark, tables_dir)
    try:
        _write_rejects(checked, None, out_dir)
        if strict:
            bad = spark.read.parquet(f"{out_dir}/review_rejects").count()
            if bad:
                raise InvalidReviewLines(f"{bad} invalid review lines, listed under {out_dir}/review_rejects")
        csv_io.write_csv(_ratings_from(checked), f"{out_dir}/avg_rating", mode="overwrite")
    finally:
        checked.unpersist()
    return csv_io.read_headerless_csv(spark, f"{out_dir}/avg_rating", AVG_RATING_SCHEMA)


def titled_rating_job(spark: SparkSession, tables_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Job 2: titles attached to product ratings, written as headerless CSV
    ``asin,title,rating`` under ``out_dir/named_rating``; unparsable metadata
    lines go to ``out_dir/meta_rejects``."""
    out_dir = out_dir or job_dir(spark, "titled_rating")
    checked = _checked_reviews(spark, tables_dir)
    decoded = _decoded_meta(spark, tables_dir)
    try:
        _write_rejects(checked, decoded, out_dir)
        named = P.attach_titles(_ratings_from(checked), _titles_from(decoded))
        csv_io.write_csv(named, f"{out_dir}/named_rating", mode="overwrite")
    finally:
        checked.unpersist()
        decoded.unpersist()
    return csv_io.read_headerless_csv(spark, f"{out_dir}/named_rating", NAMED_RATING_SCHEMA)


def title_search_job(spark: SparkSession, tables_dir: str, word: str = DEFAULT_WORD,
                     out_dir: str | None = None) -> DataFrame:
    """Job 3: keep, unchanged, the titled-rating CSV lines whose title contains
    ``word`` (case-insensitive, whole title).

    Its input is the CSV that job 2 writes from the tables; records are read by
    CSV rules, so commas and line breaks within quotes never shift fields, and a title
    with a line feed is matched as a whole.  Matching records are written as text under
    ``out_dir/filtered``.
    """
    out_dir = out_dir or job_dir(spark, "title_search")
    titled_rating_job(spark, tables_dir, out_dir=out_dir)
    records = csv_io.read_headerless_csv(spark, f"{out_dir}/named_rating", NAMED_RATING_SCHEMA)
    matched = P.with_csv_line(P.search_titles(records, word))
    csv_io.write_lines(matched, f"{out_dir}/filtered", mode="overwrite")
    return matched.select("asin", "title", "rating", "line")


def product_rating_search_job(spark: SparkSession, tables_dir: str, word: str = DEFAULT_WORD,
                              out_dir: str | None = None, unique: bool = False) -> DataFrame:
    """The whole search as one plan: reviews -> mean rating -> titles -> search,
    written as one headerless RFC 4180 CSV file under ``out_dir/search``.

    Invalid review lines (with reasons) and unparsable metadata lines are
    written beside it.  The search filter runs on the metadata side before the
    join, so only matching titles are shuffled.  With ``unique`` a product on
    several metadata lines keeps only its smallest matching title.
    """
    out_dir = out_dir or job_dir(spark, "product_rating_search")
    checked = _checked_reviews(spark, tables_dir)
    decoded = _decoded_meta(spark, tables_dir)
    try:
        _write_rejects(checked, decoded, out_dir)
        titles = P.search_titles(_titles_from(decoded), word)
        if unique:
            titles = P.one_title_per_product(titles)
        found = P.attach_titles(_ratings_from(checked), titles)
        csv_io.write_csv(found, f"{out_dir}/search", single_file=True, mode="overwrite")
    finally:
        checked.unpersist()
        decoded.unpersist()
    return csv_io.read_headerless_csv(spark, f"{out_dir}/search", NAMED_RATING_SCHEMA)


def category_rating_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rated products, reviews and mean rating of each product category.

    A product counts once under each category that any of its metadata lines names, with a
    title or without.  Invalid review lines (with reasons) and unparsable metadata lines
    are written under ``out_dir``."""
    out_dir = out_dir or job_dir(spark, "category_rating")
    checked = _checked_reviews(spark, tables_dir)
    lines = _product_lines(spark, tables_dir)
    decoded = (lines.withColumn("_r", record_categories(F.col("line")))
               .select("line_id", F.when(~F.col("_r.parsed"), F.col("line")).alias("line"), "_r.*")
               .persist(StorageLevel.DISK_ONLY))
    try:
        _write_rejects(checked, decoded, out_dir)
        named = (decoded.where(F.col("asin").isNotNull())
                 .select("asin", F.explode("categories").alias("category")))
        (P.rate_categories(checked.where(F.col("reason").isNull()).select("asin", "overall"), named)
         .write.mode("overwrite").parquet(f"{out_dir}/category_rating"))
    finally:
        checked.unpersist()
        decoded.unpersist()
    return spark.read.parquet(f"{out_dir}/category_rating")


def better_alternatives_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each rated product those that its buyers also bought and that reviewers rate higher:
    (asin, rating, alternative_asin, alternative_title, alternative_rating, alternative_reviews).

    Invalid review lines (with reasons) and unparsable metadata lines are written under
    ``out_dir``, and the report to ``out_dir/better_alternatives``."""
    out_dir = out_dir or job_dir(spark, "better_alternatives")
    checked = _checked_reviews(spark, tables_dir)
    decoded = (_product_lines(spark, tables_dir).withColumn("_r", record_purchases(F.col("line")))
               .select("line_id", F.when(~F.col("_r.parsed"), F.col("line")).alias("line"), "_r.*")
               .persist(StorageLevel.DISK_ONLY))
    try:
        _write_rejects(checked, decoded, out_dir)
        named = decoded.where(F.col("asin").isNotNull())
        (P.better_alternatives(checked.where(F.col("reason").isNull()).select("asin", "overall"),
                               named.select("asin", F.explode("also_bought").alias("other")),
                               named.where(F.length("title") > 0).select("asin", "title"))
         .write.mode("overwrite").parquet(f"{out_dir}/better_alternatives"))
    finally:
        checked.unpersist()
        decoded.unpersist()
    return spark.read.parquet(f"{out_dir}/better_alternatives")


def search_answers_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What a search finds for every word that occurs in a title: (word, n_products, rating).

    The titles of rated products are stored as an index under ``out_dir/titles``, from which
    :func:`title_index.search` answers for any text.  Invalid review lines (with reasons) and
    unparsable metadata lines are written beside it."""
    out_dir = out_dir or job_dir(spark, "search_answers")
    checked = _checked_reviews(spark, tables_dir)
    decoded = _decoded_meta(spark, tables_dir)
    try:
        _write_rejects(checked, decoded, out_dir)
        rated = P.attach_titles(_ratings_from(checked), _titles_from(decoded))
        title_index.write_index(rated, f"{out_dir}/titles")
    finally:
        checked.unpersist()
        decoded.unpersist()
    return title_index.answers(spark, f"{out_dir}/titles")


def product_rating_history_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reviews taken in year by year: (year, asin, n_new, n_total, rating) for each product
    reviewed in a year, with its average rating of that year and all earlier ones.

    The lines are checked once and dealt to a folder for each UTC year of their time under
    ``out_dir/reviews``; invalid ones go to ``out_dir/review_rejects`` with a reason.  Each year
    is then taken in on its own, in order, into the table ``out_dir/history``.
    """
    out_dir = out_dir or job_dir(spark, "product_rating_history")
    checked = check_reviews(_review_lines(spark, tables_dir), timed=True)
    year = F.year(F.timestamp_seconds("review_time"))  # null, and so a folder of its own, for invalid lines
    (checked.select("line_id", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), "asin", "overall",
                    "reason", year.alias("year"))
     .write.mode("overwrite").partitionBy("year").parquet(f"{out_dir}/reviews"))
    dealt = spark.read.schema("line_id BIGINT, line STRING, asin STRING, overall DOUBLE, reason STRING, year INT") \
        .parquet(f"{out_dir}/reviews")
    (dealt.where(F.col("year").isNull()).select("line_id", "line", "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/review_rejects"))
    for row in dealt.where(F.col("year").isNotNull()).select("year").distinct().orderBy("year").collect():
        reviews = dealt.where(F.col("year") == row["year"]).select("asin", "overall")
        rating_history.take_in(reviews, f"{out_dir}/history", row["year"])
    return rating_history.read_history(spark, f"{out_dir}/history").select(
        F.col("delivery").cast("int").alias("year"), "asin", "n_new", "n_total", "rating")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) for the queries whose inputs are JSON lines;
# used by the tests as an independent statement of the results.

_CHECKED_REVIEWS_SQL = """
WITH typed AS (
  SELECT line_id, line,
         coalesce(json_valid(line), false) AS ok
  FROM review_lines
), checked AS (
  SELECT line_id, line,
         CASE WHEN NOT ok OR json_type(line) <> 'OBJECT' THEN 'not_json'
              WHEN coalesce(json_type(line, '$.asin'), '') <> 'VARCHAR' THEN 'no_asin'
              WHEN coalesce(json_type(line, '$.overall'), 'NULL') = 'NULL' THEN 'no_rating'
              WHEN json_type(line, '$.overall') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_rating'
         END AS reason
  FROM typed
)
"""

REVIEW_QUARANTINE_SQL = _CHECKED_REVIEWS_SQL + """
SELECT line_id, line, reason FROM checked WHERE reason IS NOT NULL
"""

AVERAGE_RATING_SQL = _CHECKED_REVIEWS_SQL + """
SELECT json_extract_string(line, '$.asin') AS asin,
       avg(CAST(json_extract(line, '$.overall') AS DOUBLE)) AS rating
FROM checked WHERE reason IS NULL
GROUP BY 1
"""

RATING_HISTORY_SQL = """
WITH parsed AS (
  SELECT try_cast(line AS JSON) AS j FROM review_lines),
valid AS (
  SELECT j->>'$.asin' AS asin, CAST(j->>'$.overall' AS DOUBLE) AS overall,
         CAST(year(make_timestamp(CAST(j->>'$.unixReviewTime' AS BIGINT) * 1000000)) AS INT) AS year
  FROM parsed
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.asin') = 'VARCHAR'
    AND json_type(j, '$.overall') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(j, '$.unixReviewTime') IN ('UBIGINT', 'BIGINT')
    AND CAST(j->>'$.unixReviewTime' AS HUGEINT) BETWEEN 0 AND 4102444799),
yearly AS (SELECT year, asin, count(*) AS n_new, sum(overall) AS total FROM valid GROUP BY 1, 2)
SELECT year, asin, n_new, CAST(sum(n_new) OVER w AS BIGINT) AS n_total,
       sum(total) OVER w / sum(n_new) OVER w AS rating
FROM yearly WINDOW w AS (PARTITION BY asin ORDER BY year)
"""
