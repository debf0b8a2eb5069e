"""Ratings of users whom a factor model has never seen.

A model of the films is fitted once, to the ratings of known users, and stored.  A new user then
needs no new fit: with the films' factors fixed, their own are the solution of one small system
of equations, which a few of their ratings determine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.operators.positions import with_positions
from tallybook.operators.recommend import SPLIT_SEED, als_estimator, default_blocks, rated
from tallybook.session import shared_dir

# Ratings at the overall mean that each film starts with, so that few ratings say little.
FILM_PRIOR = 5.0


def fit_film_model(ratings: DataFrame, rank: int = 10, reg: float = 0.1, seed: int = SPLIT_SEED) -> DataFrame:
    """``(movie_id, usual, factors)`` for every film with a rating: its mean rating, drawn
    towards the mean of all, and its factors for what users make of it beyond that.

    Ids are numbered in their own order, so the fit depends on the ratings alone and not on how
    they are stored, but for rounding.  The result has a row for each film; store it to predict
    later users.
    """
    spark = ratings.sparkSession
    shared_dir(spark)
    ratings = rated(ratings).select("user_id", "movie_id", "rating")
    middle = ratings.agg(F.avg("rating")).first()[0] or 0.0
    films = ratings.groupBy("movie_id").agg(
        ((F.sum("rating") + FILM_PRIOR * middle) / (F.count(F.lit(1)) + FILM_PRIOR)).alias("usual"))
    films = with_positions(films, [F.col("movie_id")], "i")
    users = with_positions(ratings.select("user_id").distinct(), [F.col("user_id")], "u")
    rows = (ratings.join(films, "movie_id").join(users, "user_id")
            .select("u", "i", (F.col("rating") - F.col("usual")).alias("rating")).checkpoint())
    none = F.array(*[F.lit(0.0)] * rank)
    if rows.isEmpty():
        return films.select("movie_id", "usual", none.alias("factors"))
    model = als_estimator(rank, reg, seed=seed, blocks=default_blocks(spark)).fit(rows)
    factors = model.itemFactors.select(F.col("id").alias("i"), F.col("features").cast("array<double>").alias("factors"))
    return films.join(factors, "i", "left").select("movie_id", "usual", F.coalesce("factors", none).alias("factors"))


def fold_in_users(films: DataFrame, ratings: DataFrame, reg: float = 0.1, leaning_reg: float = 1.0) -> DataFrame:
    """``(user_id, leaning, tastes)`` for each user with a rating of a film in ``films``: how much
    higher they rate than others, and their factors.

    They are the least-squares fit to the user's own ratings, with ``reg`` times the number of
    ratings, and ``leaning_reg``, as weights against large values.  Only sums over a user's
    ratings are shuffled, however many there are.
    """
    rank = len(films.select("factors").first()[0]) if not films.isEmpty() else 0
    rows = rated(ratings).join(films, "movie_id")
    terms = [F.lit(1.0), *[F.col("factors")[i] for i in range(rank)]]
    rest = F.col("rating") - F.col("usual")
    upper = [(i, j) for i in range(rank + 1) for j in range(i, rank + 1)]
    sums = rows.groupBy("user_id").agg(F.array(*[F.sum(terms[i] * terms[j]) for i, j in upper]).alias("products"),
                                       F.array(*[F.sum(term * rest) for term in terms]).alias("targets"))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def solve(products: pd.Series, targets: pd.Series) -> pd.Series:
        values = np.stack(products)
        system = np.zeros((len(values), rank + 1, rank + 1))
        for k, (i, j) in enumerate(upper):
            system[:, i, j] = system[:, j, i] = values[:, k]
        # The first product counts the ratings.
        system[:, range(1, rank + 1), range(1, rank + 1)] += reg * values[:, :1]
        system[:, 0, 0] += leaning_reg
        return pd.Series(list(np.linalg.solve(system, np.stack(targets)[:, :, None])[:, :, 0]))

    found = sums.select("user_id", solve("products", "targets").alias("found"))
    return found.select("user_id", F.col("found")[0].alias("leaning"), F.slice("found", 2, rank + 1).alias("tastes"))


def predicted_rating() -> Column:
    """The rating that the columns of a film and of a folded-in user give."""
    match = F.aggregate(F.zip_with("tastes", "factors", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    return F.col("usual") + F.col("leaning") + match


def predict_new_users(films: DataFrame, shown: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` plus ``prediction``, from the stored model ``films`` and the ratings in ``shown``
    of the same users.  Rows of unknown films, and of users without a shown rating of a known
    film, are left out."""
    users = fold_in_users(films, shown)
    return (asked.join(films, "movie_id").join(users, "user_id")
            .select(*[asked[c] for c in asked.columns], predicted_rating().alias("prediction")))
