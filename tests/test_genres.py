"""Genre reports against SQL, edge cases on made-up catalogues, CSV loaders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallybook.operators import genres as G
from tallybook.plans import genres as GP
from tallybook.sources import csv_io
from tests.conftest import assert_same_rows

CASES = [
    (GP.films_per_genre, GP.FILMS_PER_GENRE_SQL),
    (GP.films_per_genre_exact, GP.FILMS_PER_GENRE_EXACT_SQL),
    (GP.film_rating_stats, GP.FILM_RATING_STATS_SQL),
    (GP.most_rated_per_genre, GP.MOST_RATED_SQL),
    (GP.least_rated_per_genre, GP.LEAST_RATED_SQL),
    (GP.best_rated_per_genre, GP.BEST_RATED_SQL),
    (GP.worst_rated_per_genre, GP.WORST_RATED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, data_root, folder, query, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(query(spark, tables), tables, sql)


def test_report_job_is_union_of_reports(spark, mid_dir, scratch):
    out = GP.genre_report_job(spark, mid_dir, out_dir=scratch)
    assert out.columns == GP.REPORT_COLUMNS
    parts = {r.report: r.n for r in out.groupBy("report").agg(F.count("*").alias("n")).collect()}
    assert parts["films_per_genre"] == 3
    for name in ("films_per_genre", "most_rated", "least_rated", "best_rated", "worst_rated"):
        assert os.path.isdir(f"{scratch}/reports/report={name}")
        assert parts[name] == GP.genre_reports(spark, mid_dir)[name].count()


def _catalogue(spark):
    movies = spark.createDataFrame(
        [(1, "A (1999)", "Music|Drama"), (2, "B", "Musical"), (2, "B", "Musical"), (3, "C", None),
         (4, "D", "animation"), (5, "E", "(no genres listed)")],
        "movie_id long, title string, genres string")
    return movies


def test_substring_and_exact_matching(spark):
    movies = _catalogue(spark)
    sub = {r.genre: r.n_movies for r in G.count_films_per_genre(movies, ["Music", "Animation", "Absent", "Music"]).collect()}
    assert sub == {"Music": 2, "Animation": 0, "Absent": 0}
    exact = {r.genre: r.n_movies for r in G.count_films_per_genre(
        movies, ["Music", "(no genres listed)"], exact=True).collect()}
    assert exact == {"Music": 1, "(no genres listed)": 1}


def test_threshold_and_ties(spark):
    movies = spark.createDataFrame([(i, f"T{i}", "Drama") for i in range(1, 5)], "movie_id long, title string, genres string")
    rows = ([(u, 1, 4.0) for u in range(10)] + [(u, 2, 4.0) for u in range(11)]
            + [(u, 3, 3.0) for u in range(11)] + [(u, 4, 4.0) for u in range(11)] + [(99, 4, None), (1, 77, 5.0)])
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    stats = G.film_stats(movies, ratings)
    best = [(r.rank, r.movie_id) for r in G.rated_by_mean(stats, ["Drama"], 10, 10).orderBy("rank").collect()]
    assert best == [(1, 2), (2, 4), (3, 3)]          # film 1 has exactly 10 ratings: out
    least = [(r.rank, r.movie_id, r.n_ratings) for r in G.least_rated(stats, ["Drama"], 10, 10).orderBy("rank").collect()]
    assert least == [(1, 2, 11), (2, 3, 11), (3, 4, 12)]   # the null rating still counts as a row
    most = [r.movie_id for r in G.most_rated(stats, ["Drama"], 2).orderBy("rank").collect()]
    assert most == [4, 2]


def test_ranking_uses_group_limit_before_shuffle(spark, mid_dir):
    plan = GP.best_rated_per_genre(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("kind", ["movies", "ratings"])
def test_csv_loader_drops_malformed_lines(spark, small_dir, scratch, kind):
    table = spark.read.parquet(f"{small_dir}/{kind}.parquet")
    header = csv_io.MOVIES_CSV_HEADER if kind == "movies" else csv_io.RATINGS_CSV_HEADER
    bad = (["x1,Title,Drama", "2,Two fields", "3,a,b,c"] if kind == "movies"
           else ["1,2,high,3", "1,2,3.0", "1,2,3.0,4,5"])
    opts = {"quote": '"', "escape": '"', "nullValue": "null"}
    body = table.select(F.to_csv(F.struct(*table.columns), opts).alias("value"))
    extra = spark.createDataFrame([(x,) for x in [header, *bad]], "value string")
    extra.unionByName(body).write.text(f"{scratch}/in")
    rows = GP.load_catalogue_csv(spark, f"{scratch}/in", kind, out_dir=f"{scratch}/out")
    assert rows.count() == len(rows.collect()) == rows.select(rows.columns[0]).count() == table.count()
    assert rows.exceptAll(table).count() == 0 and table.exceptAll(rows).count() == 0
    dropped = spark.read.text(f"{scratch}/out/dropped_lines").collect()
    assert sorted(r.value for r in dropped) == sorted(bad)


def test_report_job_matches_sql(spark, mid_dir, scratch):
    assert_same_rows(GP.genre_report_job(spark, mid_dir, out_dir=scratch), mid_dir, GP.GENRE_REPORT_SQL)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_film_titles_with_line_breaks(spark, scratch, end):
    # Made-up films; the third record is malformed and goes over two lines too.
    records = ["movieId,title,genres", '1,"Two\nlines, ""quoted""",Drama', '2,Plain,null', 'x,"Bad\nid",Drama',
               '3,"Ends in a return\r","A|B"', '4,"",Comedy', '6,,Comedy', 'alone', '5,too,many,fields']
    with open(f"{scratch}/films.csv", "w", newline="", encoding="utf-8") as file:
        file.write("".join(record + end for record in records))
    rows = GP.load_catalogue_csv(spark, f"{scratch}/films.csv", "movies", out_dir=f"{scratch}/out")
    assert sorted(map(tuple, rows.collect())) == [
        (1, 'Two\nlines, "quoted"', "Drama"), (2, "Plain", None), (3, "Ends in a return\r", "A|B"), (4, "", "Comedy"),
        (6, None, "Comedy")]
    assert rows.count() == 5
    dropped = spark.read.text(f"{scratch}/out/dropped_lines").collect()
    assert sorted(" ".join(r.value for r in dropped).split()) == sorted('x,"Bad id",Drama alone 5,too,many,fields'.split())


def test_csv_types_come_from_all_values(spark, scratch):
    rows = [(str(i), str(i), "1", "", "2.5") for i in range(3000)] + [("7", "1e3", "x", "", ".5"), ("", "", "", "", "")]
    lines = spark.createDataFrame(rows, ["whole", "number", "text", "none", "last.one"])
    lines.write.option("header", "true").csv(f"{scratch}/in")
    loaded = GP.load_csv_inferred(spark, f"{scratch}/in", {"none": "BIGINT"}, out_dir=scratch)
    types = {"whole": "BIGINT", "number": "DOUBLE", "text": "STRING", "none": "BIGINT", "last.one": "DOUBLE"}
    assert dict(spark.read.parquet(f"{scratch}/column_types").collect()) == types
    assert loaded.count() == len(rows) and loaded.where("number = 1000 and whole = 7 and text = 'x'").count() == 1


def test_a_film_titled_null_keeps_its_title(spark, scratch):
    lines = ["movieId,title,genres", '1,"null",Drama', '2,null,null', '3,"null","null"', '4,"say ""null"", twice",null',
             '5,"x,""null"",y","null"', '"6","a null",b']
    with open(f"{scratch}/movies.csv", "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")
    rows, dropped = csv_io.read_movies_csv(spark, f"{scratch}/movies.csv")
    assert sorted(map(tuple, rows.collect())) == [
        (1, "null", "Drama"), (2, None, None), (3, "null", "null"), (4, 'say "null", twice', None),
        (5, 'x,"null",y', "null"), (6, "a null", "b")]
    assert dropped.count() == 0
