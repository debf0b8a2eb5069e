"""Physical-plan checks: work stays on the JVM, inputs are parsed and scanned
once, scans read only the columns they need, rankings limit before shuffling."""

from __future__ import annotations

import pytest

from tallybook.plans import feed as FP
from tallybook.plans import genres as GP
from tallybook.plans import products as PP


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metadata_decoder_runs_once_per_line(spark, small_dir):
    plan = _plan(PP.product_titles_query(spark, small_dir))
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("query", [PP.review_quarantine, FP.decode_statuses, FP.classify_statuses])
def test_json_parsed_once_per_row(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert plan.count("parseJson") == 1
    assert "Generate" in plan


@pytest.mark.parametrize("query", [GP.most_rated_per_genre, GP.best_rated_per_genre, FP.ranked_author_counts])
def test_rankings_limit_before_the_shuffle(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_one_ratings_scan_per_ranking(spark, small_dir):
    plan = _plan(GP.worst_rated_per_genre(spark, small_dir))
    assert plan.count("ratings.parquet") == 1


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = GP.film_rating_stats(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    feed_plan = _plan(FP.producer_log_unmatched(spark, small_dir))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in feed_plan
