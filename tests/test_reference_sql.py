"""Every report with reference SQL returns what the SQL returns, on two table sets."""

from __future__ import annotations

import os

import pytest

from recaudo.operators import sql as reference_sql
from recaudo.plans import queries
from tests.reference import assert_same, duck

NAMES = reference_sql.available()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, root, con, name):
    df = getattr(queries, name)(spark, root)
    if key := reference_sql.OPEN_KEYS.get(name):
        assert df.select(key).where(f"{key} is not null").distinct().count() == df.count()
        df = df.drop(key)
    assert_same(df, con, reference_sql.load(name))
