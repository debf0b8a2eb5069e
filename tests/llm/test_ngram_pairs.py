"""Which pairs the similarity join looks at: all that may be similar, and few others."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallybook.llm import ngram_join as J


@pytest.mark.parametrize(("percent", "at_once"), [(80, 1_000_000), (85, 7), (50, 20)])
def test_columns_pair_what_may_be_similar(monkeypatch, percent, at_once):
    monkeypatch.setattr(J, "PAIRS_AT_ONCE", at_once)
    rng = np.random.default_rng(percent)
    for _ in range(60):
        size = rng.integers(1, 12, 6)
        column = np.repeat(np.arange(6), size)[rng.permutation(size.sum())]
        component = rng.integers(0, 3, len(column))
        n = rng.integers(1, 30, len(column))
        place = rng.integers(0, n)
        found = [sorted(pair) for x, y in J._pairs_in_columns(column, component, n, place, percent)
                 for pair in zip(x.tolist(), y.tolist())]
        expected = [[i, j] for i in range(len(column)) for j in range(i + 1, len(column))
                    if column[i] == column[j] and component[i] != component[j]
                    # Both share no more than what comes from this place on.
                    and 100 * min(n[i] - place[i], n[j] - place[j]) >= percent * (
                        n[i] + n[j] - min(n[i] - place[i], n[j] - place[j]))]
        assert sorted(found) == expected


def test_documents_of_one_template_are_not_paired(spark, monkeypatch):
    # Made-up pages: 260 words in common and about 30 of their own.
    picks, pairs = random.Random(1), []
    common = [f"common{picks.randrange(10**6)}" for _ in range(260)]
    texts = [" ".join(common[:99] + [f"own{i}x{k}" for k in range(picks.randrange(26, 36))] + common[99:])
             for i in range(1500)]
    texts += [texts[7] + " more", texts[8]]
    product = J._product

    def counted(*args, **options):
        found = product(*args, **options)
        pairs.append(found.count())
        return found

    monkeypatch.setattr(J, "_product", counted)
    groups = J.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: r.component for r in groups if r.component != r.doc_id} == {1500: 7, 1501: 8}
    assert sum(pairs) < 20
