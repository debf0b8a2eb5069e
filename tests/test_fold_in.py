"""Predictions for users unseen in training."""

from __future__ import annotations

import numpy as np
import pytest
from tallybook.operators import fold_in as FI


def test_users_are_served_from_the_stored_model_alone(spark):
    # A made-up model of four films.
    factors = {1: (3.0, [1.0, 0.0]), 2: (4.0, [0.0, 1.0]), 3: (2.5, [0.5, 0.5]), 4: (3.5, [-1.0, 2.0])}
    films = spark.createDataFrame([(i, u, f) for i, (u, f) in factors.items()],
                                  "movie_id long, usual double, factors array<double>")
    shown = [(7, 1, 4.5), (7, 2, 3.0), (7, 3, 3.0), (8, 4, 1.0), (8, 99, 5.0), (9, 99, 5.0), (7, 4, None)]
    schema = "user_id long, movie_id long, rating double"
    asked = spark.createDataFrame([(7, 4, 1.0), (7, 4, 1.0), (8, 1, None), (9, 1, 2.0), (7, 99, 2.0)], schema)
    found = FI.predict_new_users(films, spark.createDataFrame(shown, schema), asked).collect()
    assert sorted((r.user_id, r.movie_id) for r in found) == [(7, 4), (7, 4), (8, 1)]
    for user, film in ((7, 4), (8, 1)):
        own = [(factors[m], r) for u, m, r in shown if u == user and m in factors and r is not None]
        x = np.array([[1.0, *f] for (_, f), _ in own])
        y = np.array([r - usual for (usual, _), r in own])
        leaning = np.linalg.solve(x.T @ x + np.diag([1.0, 0.1 * len(own), 0.1 * len(own)]), x.T @ y)
        expected = factors[film][0] + leaning @ [1.0, *factors[film][1]]
        assert all(r.prediction == pytest.approx(expected) for r in found if r.user_id == user)


def test_without_ratings(spark):
    none = spark.createDataFrame([], "user_id long, movie_id long, rating double")
    films = FI.fit_film_model(none)
    assert films.count() == 0 and FI.predict_new_users(films, none, none).count() == 0
