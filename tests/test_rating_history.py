"""Ratings over deliveries: the same as over all reviews at once, without reading old ones."""

from __future__ import annotations

import os

import pytest

from tallybook.operators.rating_history import read_history, take_in
from tallybook.plans import products as PP
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_yearly_ratings_match_sql(spark, data_root, folder, scratch):
    tables = os.path.join(data_root, folder)
    assert_same_rows(PP.product_rating_history_job(spark, tables, scratch), tables, PP.RATING_HISTORY_SQL)
    lines = spark.read.parquet(f"{tables}/review_lines.parquet").count()
    rejects = spark.read.parquet(f"{scratch}/review_rejects")
    taken = spark.read.parquet(f"{scratch}/history").agg({"n_new": "sum"}).first()[0]
    assert rejects.where("reason is null").count() == 0 and rejects.count() + taken == lines


def test_times_must_be_whole_seconds(spark, scratch):
    # Made-up review lines.
    times = ["0", "4102444799", "4102444800", "-1", "1.5", '"7"', "null", "[1]", "99999999999999999999"]
    lines = [f'{{"asin": "A", "overall": 4, "unixReviewTime": {t}}}' for t in times] + ['{"asin": "A", "overall": 4}']
    lines += ['{"asin": "B", "overall": 1, "unixReviewTime": 5},"#end#"']
    spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").write.parquet(f"{scratch}/review_lines.parquet")
    rows = PP.product_rating_history_job(spark, scratch, f"{scratch}/out").collect()
    assert sorted((r.year, r.asin, r.n_new, r.n_total) for r in rows) == [(1970, "A", 1, 1), (2099, "A", 1, 2)]
    reasons = spark.read.parquet(f"{scratch}/out/review_rejects").groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in reasons} == {"bad_time": 8, "not_json": 1}


def test_a_delivery_repeated_counts_once(spark, scratch):
    def reviews(*rows):
        return spark.createDataFrame(rows, "asin string, overall double")

    history = f"{scratch}/history"
    assert read_history(spark, history).count() == 0
    take_in(reviews(("A", 5.0), ("A", 4.0), ("B", 1.0)), history, 1)
    take_in(reviews(("A", 1.0)), history, 2)
    for _ in range(2):  # the second time after a failure, say
        take_in(reviews(("A", 2.0), ("C", 3.0), ("B", 2.0)), history, 3)
    found = {(r.delivery, r.asin): (r.n_new, r.n_total, r.rating) for r in read_history(spark, history).collect()}
    assert found == {(1, "A"): (2, 2, 4.5), (1, "B"): (1, 1, 1.0), (2, "A"): (1, 3, 10 / 3),
                     (3, "A"): (1, 4, 3.0), (3, "B"): (1, 2, 1.5), (3, "C"): (1, 1, 3.0)}
