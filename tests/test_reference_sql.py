"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from rosterkit.plans import catalog
from rosterkit.plans.reference_sql import reference_sql

from tests import oracle
from tests.conftest import data_dir

SQL = reference_sql()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return str(data_dir() / request.param)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, root, name):
    con = oracle.duck(root)
    problem = oracle.diff(getattr(catalog, name)(spark, root), con, SQL[name])
    assert problem is None, problem
