"""Hard negatives against a search of all pairs, on vectors made up here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybook.llm import hard_negatives as H


def all_pairs(rows, is_anchor, n_positives=5, n_negatives=5, percent=80):
    """The same result from the score of every pair."""
    whole = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, label, vector in whole:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in whole)
        positives = [(-s, i) for s, i, other in scored if other == label and i != anchor][:n_positives]
        for high, positive in positives:
            near = [(-s, i) for s, i, other in scored if other != label and percent * high <= -100 * s <= 100 * high]
            out += [(anchor, positive, rank, i, high, s) for rank, (s, i) in enumerate(near[:n_negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize(("block", "batch"), [(1 << 13, 1 << 14), (60, 9)])
def test_same_rows_as_all_pairs(spark, monkeypatch, block, batch):
    monkeypatch.setattr(H, "BLOCK_ROWS", block)
    monkeypatch.setattr(H, "BATCH_ROWS", batch)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(np.float32(x)) for x in (centres[i % 6] + rng.normal(size=8)) / 3], int(rng.integers(4)))
            for i in range(400)]
    rows += [(i, rows[i % 10][1], i % 3) for i in range(400, 440)]  # equal vectors under several ids
    rows += [(440, None, 1), (441, rows[0][1], None), (None, rows[0][1], 1), (442, [1.0] * 7 + [None], 1),
             (443, [1.0] * 7 + [float("nan")], 1), (444, [float("-inf")] * 8, 1), (445, [0.0] * 8, 1),
             (446, [], 2), (447, [9.0, -9.0], 2), rows[10], (450, [3.0] * 8, 77)]
    vectors = spark.createDataFrame([(*r, "x", 0) for r in rows],
                                    "vec_id long, embedding array<float>, label int, block string, anchor int")
    found = H.hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = all_pairs(rows, lambda i: i % 5 == 0)
    assert len(expected) > 500 and sorted(map(tuple, found.collect())) == expected


def test_without_rows_or_anchors(spark):
    vectors = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert H.hard_negatives(vectors.filter("false"), F.lit(True)).count() == 0
    assert H.hard_negatives(vectors, F.lit(False)).count() == 0
    assert H.hard_negatives(vectors, F.lit(True)).count() == 0


def test_lists_are_not_read_to_their_end():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-20, 20, (4000, 6))
    vectors[:50] += 300
    block = H.SortedBlock(np.arange(4000), vectors)
    read = [len(rows) for rows, _, bound in block.accesses(np.full(6, 5)) if bound > 9000]
    ids, scores = block.best(np.full(6, 5), np.ones(4000, bool), np.array([H.LOWEST]), np.array([H.HIGHEST]), 5)[0]
    assert sum(read) < 1000 and set(ids) <= set(range(50))
    assert list(scores) == sorted(vectors.sum(1) * 5)[:-6:-1]
