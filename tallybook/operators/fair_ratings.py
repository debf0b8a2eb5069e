"""Film ratings that allow for strict raters and for few ratings.

Each user has a leaning and each film an offset from the overall mean; together they minimise the
squared error of all ratings plus a penalty on large values.  With the films' offsets given, a
user's leaning is a plain mean, so only the equations of the offsets are left.  The conjugate
gradient method solves them: a step costs two joins over the ratings, and its vectors are tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.operators.recommend import rated
from tallybook.session import shared_dir

# The solution is taken when the equations are met up to this part of their right-hand side.
TOLERANCE = 1e-7
MAX_STEPS = 200


def film_offsets(ratings: DataFrame, reg: float = 10.0) -> tuple[float | None, DataFrame]:
    """The mean rating, and ``(movie_id, n_ratings, avg_rating, offset)`` for each rated film."""
    shared_dir(ratings.sparkSession)
    ratings = rated(ratings)
    middle = ratings.agg(F.avg("rating")).first()[0]
    # Repeated ratings of a film by a user are one row with a count.
    pairs = (ratings.groupBy("user_id", "movie_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.lit(middle)).alias("total")).checkpoint())
    users = pairs.groupBy("user_id").agg((F.sum("n") + reg).alias("weight"), F.sum("total").alias("total")).checkpoint()

    def through_users(per_user: DataFrame) -> DataFrame:
        """``(movie_id, back)``: what each film gets of its users' values."""
        return (pairs.join(per_user, "user_id").groupBy("movie_id").agg(F.sum(F.col("n") * F.col("value")).alias("back")))

    films = (pairs.groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
             .join(through_users(users.select("user_id", (F.col("total") / F.col("weight")).alias("value"))), "movie_id")
             .select("movie_id", "n", "total", F.lit(0.0).alias("x"), (F.col("total") - F.col("back")).alias("r")))
    # The steps are scaled by the films' numbers of ratings, which differ widely.
    scaled = F.col("r") / (F.col("n") + reg)
    films = films.withColumn("p", scaled).checkpoint()
    rho, first = films.agg(F.sum(F.col("r") * scaled), F.sum(F.col("r") * scaled)).first()
    for _ in range(MAX_STEPS):
        if not rho or rho <= TOLERANCE ** 2 * first:
            break
        spread = (pairs.join(films.select("movie_id", "p"), "movie_id").groupBy("user_id")
                  .agg(F.sum(F.col("n") * F.col("p")).alias("sum")).join(users, "user_id")
                  .select("user_id", (F.col("sum") / F.col("weight")).alias("value")))
        films = (films.join(through_users(spread), "movie_id")
                 .withColumn("q", (F.col("n") + reg) * F.col("p") - F.col("back")).drop("back").checkpoint())
        step = rho / films.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        films = films.withColumns({"x": F.col("x") + step * F.col("p"), "r": F.col("r") - step * F.col("q")}).drop("q")
        before, rho = rho, films.agg(F.sum(F.col("r") * scaled)).first()[0]
        films = films.withColumn("p", scaled + rho / before * F.col("p"))
    return middle, films.select("movie_id", F.col("n").alias("n_ratings"),
                                (F.col("total") / F.col("n") + F.lit(middle)).alias("avg_rating"), F.col("x").alias("offset"))


def fair_ratings(ratings: DataFrame, catalogue: DataFrame, reg: float = 10.0) -> DataFrame:
    """``(movie_id, title, n_ratings, avg_rating, fair_rating)`` for each rated film of ``catalogue``.

    ``fair_rating`` is the mean of all ratings plus the film's offset.  Larger values of ``reg``
    draw films and users with few ratings closer to the mean.
    """
    middle, films = film_offsets(ratings, reg)
    titles = catalogue.select("movie_id", "title").dropDuplicates(["movie_id"])
    return films.join(titles, "movie_id").select("movie_id", "title", "n_ratings", "avg_rating",
                                                 (F.lit(middle) + F.col("offset")).alias("fair_rating"))
