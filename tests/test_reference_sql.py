"""Each relational query equals its reference SQL run by DuckDB on the same
tables, at sf0.01 and on the small table copy with nulls and repeated rows."""

from __future__ import annotations

import os

import pytest

from matchlake.plans import contest, ingest, study
from matchlake.streaming import latest_quotes, live_results
from matchlake.plans.sql import load, names
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck

MODULES = [study, contest, ingest, live_results, latest_quotes]
QUERIES = {n: getattr(m, n) for m in MODULES for n in names() if hasattr(m, n)}


def odd_dir() -> str:
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql_sf001(spark, sf001, name):
    expected = duck(sf001).execute(load(name)).df()
    assert_same_rows(QUERIES[name](spark, sf001), expected)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql_odd_rows(spark, name):
    d = odd_dir()
    if not os.path.isdir(d):
        pytest.skip("no odd-row table copy next to the scale folders")
    expected = duck(d).execute(load(name)).df()
    assert_same_rows(QUERIES[name](spark, d), expected)
