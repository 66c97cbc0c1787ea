"""Every job with reference SQL returns exactly the rows of that SQL, on real and odd extracts."""

from __future__ import annotations

import os

import pytest
from helpers import assert_same_rows

from gridtide.plans import jobs, sql

NAMES = sql.available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert_same_rows(getattr(jobs, name)(spark, root), root, sql.load(name), name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd extract")
    assert_same_rows(getattr(jobs, name)(spark, root), root, sql.load(name), name)
