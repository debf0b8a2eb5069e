"""Stored titles find what a reading of all titles finds."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from tallybook.operators import title_index as TI
from tallybook.plans import products as PP


def expected_answers(titled: list) -> dict:
    found: dict = {}
    words = {w for _, title, _ in titled for w in re.split(TI.BETWEEN_WORDS, title.lower()) if w}
    for word in words:
        ratings = {asin: rating for asin, title, rating in titled if word in title.lower()}
        found[word] = (len(ratings), pytest.approx(sum(ratings.values()) / len(ratings)))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_answers_and_searches_match_all_titles(spark, data_root, folder, scratch):
    tables = os.path.join(data_root, folder)
    found = {r.word: (r.n_products, r.rating) for r in PP.search_answers_job(spark, tables, scratch).collect()}
    titled = [tuple(r) for r in PP.titled_ratings(spark, tables).collect()]
    assert len(found) > 100 and found == expected_answers(titled)
    for text in ("Case", "e", "ca", "& ", ", ", "case f", "no such text", "é", "100%"):
        rows = TI.search(spark, f"{scratch}/titles", text).collect()
        assert sorted(map(tuple, rows)) == sorted(t for t in titled if text.lower() in t[1].lower()), text


def test_a_search_reads_one_gram(spark, scratch):
    titles = [("A", "Bookcase", 4.0), ("B", "CASE for books", 2.0), ("C", "aaa aab", 5.0), ("C", "other", 5.0), ("D", "", 1.0)]
    TI.write_index(spark.createDataFrame(titles, "asin string, title string, rating double"), scratch)
    assert {r.word: (r.n_products, r.rating) for r in TI.answers(spark, scratch).collect()} == expected_answers(titles[:4])
    assert TI.search(spark, scratch, "").count() == 4
    plan = TI.search(spark, scratch, "bookc")._jdf.queryExecution().toString()
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(gram,", plan)
    assert spark.read.parquet(f"{scratch}/grams").where(F.length("gram") != TI.SIZE).count() == 0
