"""Every feed query against its SQL statement, on regular and odd tables."""

from __future__ import annotations

import os

import pytest

from tallybook.plans import feed as FP
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(FP.ORACLES))
def test_feed_query_matches_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    assert_same_rows(getattr(FP, name)(spark, tables), tables, FP.ORACLES[name])
