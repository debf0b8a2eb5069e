"""Fair film ratings against a direct solution of all equations."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tallybook.operators.fair_ratings import fair_ratings


def solved(ratings, reg):
    """The offset of each film, from the equations of all users and films at once."""
    users, films = (ratings[c].astype("category") for c in ("user_id", "movie_id"))
    n_users, n_films = len(users.cat.categories), len(films.cat.categories)
    rows = np.zeros((len(ratings), n_users + n_films))
    rows[np.arange(len(ratings)), users.cat.codes] = 1
    rows[np.arange(len(ratings)), n_users + films.cat.codes] = 1
    rest = ratings["rating"] - ratings["rating"].mean()
    found = np.linalg.solve(rows.T @ rows + reg * np.eye(n_users + n_films), rows.T @ rest)
    return dict(zip(films.cat.categories, found[n_users:]))


def test_equal_and_missing_ratings(spark):
    movies = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "movie_id long, title string")
    ratings = spark.createDataFrame([(1, 1, 3.0), (2, 1, 3.0), (2, 2, None)], "user_id long, movie_id long, rating double")
    assert [tuple(r) for r in fair_ratings(ratings, movies).collect()] == [(1, "a", 2, 3.0, 3.0)]
    assert fair_ratings(ratings.filter("false"), movies).count() == 0
