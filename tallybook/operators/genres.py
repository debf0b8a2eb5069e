"""Genre analytics over a film catalogue and its ratings.

Ratings are aggregated to one row per film before anything else, then joined to
the distinct films once; every requested genre is ranked in one windowed pass.
``row_number() <= n`` lets Spark insert a per-partition group limit before the
genre shuffle, so each genre moves at most ``n`` rows per map task however many
films it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GENRES = ("Animation", "Romance", "Documentary")


def unique_names(names: Sequence[str]) -> list[str]:
    """The names in their given order, each once."""
    return list(dict.fromkeys(names))


def distinct_films(movies: DataFrame) -> DataFrame:
    """One row per movie_id (rows sharing an id are copies)."""
    return movies.select("movie_id", "title", "genres").distinct()


def matched_genres(genres_col: Column, genres: Sequence[str], exact: bool = False) -> Column:
    """Array of the requested genres a film's genres string matches.

    By default a genre matches as a case-sensitive substring (``Music`` matches
    ``Musical``); with ``exact`` it must equal one ``|``-separated token.  A null
    genres string matches nothing.
    """
    requested = F.array(*[F.lit(g) for g in unique_names(genres)])
    if exact:
        tokens = F.split(genres_col, r"\|", -1)
        return F.filter(requested, lambda g: F.coalesce(F.array_contains(tokens, g), F.lit(False)))
    return F.filter(requested, lambda g: F.coalesce(genres_col.contains(g), F.lit(False)))


def films_by_genre(films: DataFrame, genres: Sequence[str], exact: bool = False) -> DataFrame:
    """One row per (requested genre, matching film), with the film's columns."""
    return (films.withColumn("genre", F.explode(matched_genres(F.col("genres"), genres, exact)))
            .select("genre", *films.columns))


def count_films_per_genre(movies: DataFrame, genres: Sequence[str], exact: bool = False) -> DataFrame:
    """(genre, n_movies): distinct films per requested genre, 0 when none match."""
    names = unique_names(genres)
    films = movies.select("movie_id", "genres").distinct()
    matched = (films.select(F.explode(matched_genres(F.col("genres"), names, exact)).alias("genre"))
               .groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies")))
    # One zero row per requested genre; the union is then summed per genre.
    zeros = (movies.sparkSession.range(1).select(F.explode(F.array(*[F.lit(g) for g in names])).alias("genre"))
             .withColumn("n_movies", F.lit(0).cast("bigint")))
    return (matched.unionByName(zeros).groupBy("genre")
            .agg(F.sum("n_movies").cast("bigint").alias("n_movies")))


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Per film: n_rows (all rating rows), n_ratings (non-null) and avg_rating."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"))


def film_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating statistics joined to the distinct films; ratings of unknown films
    and films without ratings drop out."""
    return (rating_stats(ratings).join(distinct_films(movies), "movie_id", "inner")
            .select("movie_id", "title", "genres", "n_rows", "n_ratings", "avg_rating"))


def top_per_genre(stats: DataFrame, genres: Sequence[str], order: list[Column], n: int,
                  exact: bool = False) -> DataFrame:
    """Rank each requested genre's films by ``order`` (ties by movie_id) and keep
    ranks 1..n; adds ``genre`` and ``rank``."""
    window = Window.partitionBy("genre").orderBy(*order, F.col("movie_id").asc())
    return (films_by_genre(stats, genres, exact)
            .withColumn("rank", F.row_number().over(window))
            .where(F.col("rank") <= n))


def most_rated(stats: DataFrame, genres: Sequence[str], n: int = 10) -> DataFrame:
    """Top n per genre by number of rating rows; no threshold."""
    return (top_per_genre(stats, genres, [F.col("n_rows").desc()], n)
            .select("genre", "rank", "movie_id", "title", "genres", F.col("n_rows").alias("n_ratings")))


def least_rated(stats: DataFrame, genres: Sequence[str], n: int = 10, min_ratings: int = 10) -> DataFrame:
    """Bottom n per genre by number of rating rows, among films with more than
    ``min_ratings`` rows."""
    kept = stats.where(F.col("n_rows") > min_ratings)
    return (top_per_genre(kept, genres, [F.col("n_rows").asc()], n)
            .select("genre", "rank", "movie_id", "title", "genres", F.col("n_rows").alias("n_ratings")))


def rated_by_mean(stats: DataFrame, genres: Sequence[str], n: int = 10, min_ratings: int = 10,
                  ascending: bool = False) -> DataFrame:
    """Top (or, with ``ascending``, bottom) n per genre by mean rating, among
    films with more than ``min_ratings`` non-null ratings."""
    kept = stats.where(F.col("n_ratings") > min_ratings)
    order = F.col("avg_rating").asc() if ascending else F.col("avg_rating").desc()
    return (top_per_genre(kept, genres, [order], n)
            .select("genre", "rank", "movie_id", "title", "genres", "n_ratings", "avg_rating"))
