"""Genre report jobs over the ``movies`` and ``ratings`` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.operators import genres as G
from tallybook.session import job_dir
from tallybook.tables import load_table

DEFAULT_GENRES = G.DEFAULT_GENRES


def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "movies").select("movie_id", "title", "genres")


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "ratings").select("movie_id", "rating")


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.film_stats(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def films_per_genre(spark: SparkSession, tables_dir: str,
                    genres: Sequence[str] = DEFAULT_GENRES) -> DataFrame:
    """Distinct films per requested genre, genre names matched as substrings."""
    return G.count_films_per_genre(_movies(spark, tables_dir), genres)


def films_per_genre_exact(spark: SparkSession, tables_dir: str,
                          genres: Sequence[str] = DEFAULT_GENRES) -> DataFrame:
    """Distinct films per requested genre, genre names matched as whole tokens."""
    return G.count_films_per_genre(_movies(spark, tables_dir), genres, exact=True)


def film_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated film of the catalogue: rating rows, non-null ratings, mean."""
    return _stats(spark, tables_dir)


def most_rated_per_genre(spark: SparkSession, tables_dir: str,
                         genres: Sequence[str] = DEFAULT_GENRES, n: int = 10) -> DataFrame:
    return G.most_rated(_stats(spark, tables_dir), genres, n)


def least_rated_per_genre(spark: SparkSession, tables_dir: str,
                          genres: Sequence[str] = DEFAULT_GENRES, n: int = 10,
                          min_ratings: int = 10) -> DataFrame:
    return G.least_rated(_stats(spark, tables_dir), genres, n, min_ratings)


def best_rated_per_genre(spark: SparkSession, tables_dir: str,
                         genres: Sequence[str] = DEFAULT_GENRES, n: int = 10,
                         min_ratings: int = 10) -> DataFrame:
    return G.rated_by_mean(_stats(spark, tables_dir), genres, n, min_ratings)


def worst_rated_per_genre(spark: SparkSession, tables_dir: str,
                          genres: Sequence[str] = DEFAULT_GENRES, n: int = 10,
                          min_ratings: int = 10) -> DataFrame:
    return G.rated_by_mean(_stats(spark, tables_dir), genres, n, min_ratings, ascending=True)


REPORT_COLUMNS = ["report", "genre", "rank", "movie_id", "title", "genres",
                  "n_ratings", "avg_rating", "n_movies"]


def _as_report(df: DataFrame, report: str) -> DataFrame:
    cols = []
    types = {"rank": "int", "movie_id": "bigint", "title": "string", "genres": "string",
             "n_ratings": "bigint", "avg_rating": "double", "n_movies": "bigint", "genre": "string"}
    for c in REPORT_COLUMNS:
        if c == "report":
            cols.append(F.lit(report).alias("report"))
        elif c in df.columns:
            cols.append(F.col(c).cast(types[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(types[c]).alias(c))
    return df.select(*cols)


def genre_reports(spark: SparkSession, tables_dir: str, genres: Sequence[str] = DEFAULT_GENRES,
                  n: int = 10, min_ratings: int = 10, stats: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five reports over one reading of the inputs, keyed by report name.

    All rankings share one per-film aggregate (``stats``, computed here when
    not given); within a single plan Spark reuses its shuffle.
    """
    movies = _movies(spark, tables_dir)
    if stats is None:
        stats = G.film_stats(movies, _ratings(spark, tables_dir))
    return {
        "films_per_genre": G.count_films_per_genre(movies, genres),
        "most_rated": G.most_rated(stats, genres, n),
        "least_rated": G.least_rated(stats, genres, n, min_ratings),
        "best_rated": G.rated_by_mean(stats, genres, n, min_ratings),
        "worst_rated": G.rated_by_mean(stats, genres, n, min_ratings, ascending=True),
    }


def genre_report_job(spark: SparkSession, tables_dir: str, genres: Sequence[str] = DEFAULT_GENRES,
                     n: int = 10, min_ratings: int = 10, out_dir: str | None = None) -> DataFrame:
    """Films per genre plus the most, least, best and worst rated n films of
    each requested genre.

    The ratings are aggregated once into per-film statistics, written under
    ``out_dir/film_stats`` (one row per film) and ranked from there.  The five
    reports are written in one pass, each on its own under
    ``out_dir/reports/report=<name>`` sorted by genre and rank; their union
    (with a ``report`` column) is returned.
    """
    out_dir = out_dir or job_dir(spark, "genre_report")
    _stats(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/film_stats")
    stats = spark.read.parquet(f"{out_dir}/film_stats")
    reports = genre_reports(spark, tables_dir, genres, n, min_ratings, stats)
    union = None
    for name, df in reports.items():
        part = _as_report(df, name)
        union = part if union is None else union.unionByName(part)
    (union.repartition("report").sortWithinPartitions("genre", "rank")
     .write.mode("overwrite").partitionBy("report").parquet(f"{out_dir}/reports"))
    return spark.read.parquet(f"{out_dir}/reports").select(*REPORT_COLUMNS)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) with the default parameters.

_FILMS_SQL = """
WITH films AS (SELECT DISTINCT movie_id, title, genres FROM movies),
     wanted(genre) AS (VALUES ('Animation'), ('Romance'), ('Documentary')),
     stats AS (
       SELECT f.movie_id, f.title, f.genres, count(*) AS n_rows,
              count(r.rating) AS n_ratings, avg(r.rating) AS avg_rating
       FROM ratings r JOIN films f USING (movie_id)
       GROUP BY f.movie_id, f.title, f.genres),
     by_genre AS (
       SELECT w.genre, s.* FROM stats s JOIN wanted w ON contains(s.genres, w.genre))
"""

FILMS_PER_GENRE_SQL = _FILMS_SQL + """
SELECT w.genre, count(f.movie_id) AS n_movies
FROM wanted w LEFT JOIN films f ON contains(f.genres, w.genre)
GROUP BY w.genre
"""

FILMS_PER_GENRE_EXACT_SQL = _FILMS_SQL + """
SELECT w.genre, count(f.movie_id) AS n_movies
FROM wanted w LEFT JOIN films f ON list_contains(string_split(f.genres, '|'), w.genre)
GROUP BY w.genre
"""

FILM_RATING_STATS_SQL = _FILMS_SQL + """
SELECT movie_id, title, genres, n_rows, n_ratings, avg_rating FROM stats
"""

MOST_RATED_SQL = _FILMS_SQL + """
SELECT genre, rank, movie_id, title, genres, n_ratings FROM (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY n_rows DESC, movie_id) AS INT) AS rank,
         movie_id, title, genres, n_rows AS n_ratings FROM by_genre)
WHERE rank <= 10
"""

LEAST_RATED_SQL = _FILMS_SQL + """
SELECT genre, rank, movie_id, title, genres, n_ratings FROM (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY n_rows ASC, movie_id) AS INT) AS rank,
         movie_id, title, genres, n_rows AS n_ratings FROM by_genre WHERE n_rows > 10)
WHERE rank <= 10
"""

BEST_RATED_SQL = _FILMS_SQL + """
SELECT genre, rank, movie_id, title, genres, n_ratings, avg_rating FROM (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movie_id) AS INT) AS rank,
         movie_id, title, genres, n_ratings, avg_rating FROM by_genre WHERE n_ratings > 10)
WHERE rank <= 10
"""

WORST_RATED_SQL = _FILMS_SQL + """
SELECT genre, rank, movie_id, title, genres, n_ratings, avg_rating FROM (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating ASC, movie_id) AS INT) AS rank,
         movie_id, title, genres, n_ratings, avg_rating FROM by_genre WHERE n_ratings > 10)
WHERE rank <= 10
"""


def load_catalogue_csv(spark: SparkSession, csv_path: str, kind: str = "movies",
                       out_dir: str | None = None) -> DataFrame:
    """Load a headered film (``kind='movies'``) or ratings (``kind='ratings'``)
    CSV file with its declared schema bound by position.

    Malformed lines are dropped and written, for review, under
    ``out_dir/dropped_lines``; the loaded rows are returned.
    """
    from tallybook.sources import csv_io

    out_dir = out_dir or job_dir(spark, f"{kind}_csv_load")
    reader = csv_io.read_movies_csv if kind == "movies" else csv_io.read_ratings_csv
    rows, dropped = reader(spark, csv_path)
    dropped.write.mode("overwrite").text(f"{out_dir}/dropped_lines")
    return rows


def load_csv_inferred(spark: SparkSession, csv_path: str, if_empty: dict[str, str] | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Load a headered CSV file without a declared schema; the type found for each column
    is written under ``out_dir/column_types``."""
    from tallybook.sources import csv_io

    out_dir = out_dir or job_dir(spark, "csv_inferred")
    rows, types = csv_io.read_csv_inferred(spark, csv_path, if_empty)
    spark.createDataFrame(list(types.items()), "name string, type string") \
        .write.mode("overwrite").parquet(f"{out_dir}/column_types")
    return rows


_REPORT_TAIL = """
SELECT 'films_per_genre' AS report, genre, CAST(NULL AS INT) AS rank, CAST(NULL AS BIGINT) AS movie_id,
       CAST(NULL AS VARCHAR) AS title, CAST(NULL AS VARCHAR) AS genres, CAST(NULL AS BIGINT) AS n_ratings,
       CAST(NULL AS DOUBLE) AS avg_rating, n_movies FROM fpg
UNION ALL SELECT 'most_rated', genre, rank, movie_id, title, genres, n_ratings, NULL, NULL FROM most
UNION ALL SELECT 'least_rated', genre, rank, movie_id, title, genres, n_ratings, NULL, NULL FROM least
UNION ALL SELECT 'best_rated', genre, rank, movie_id, title, genres, n_ratings, avg_rating, NULL FROM best
UNION ALL SELECT 'worst_rated', genre, rank, movie_id, title, genres, n_ratings, avg_rating, NULL FROM worst
"""


def _as_cte(sql: str) -> str:
    return sql.split(_FILMS_SQL, 1)[1]


GENRE_REPORT_SQL = (_FILMS_SQL + ", fpg AS (" + _as_cte(FILMS_PER_GENRE_SQL) + ")"
                    + ", most AS (" + _as_cte(MOST_RATED_SQL) + ")"
                    + ", least AS (" + _as_cte(LEAST_RATED_SQL) + ")"
                    + ", best AS (" + _as_cte(BEST_RATED_SQL) + ")"
                    + ", worst AS (" + _as_cte(WORST_RATED_SQL) + ")" + _REPORT_TAIL)
