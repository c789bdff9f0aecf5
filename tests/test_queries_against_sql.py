"""Test that each named query with a reference SQL file returns the same rows as that SQL."""

from pathlib import Path

import pytest

from judgeworks import plans
from judgeworks.plans.catalog import named_queries
from judgeworks.plans.statements import load_sql
from tests.support.compare import assert_same_rows

SQL_QUERY_NAMES = {path.stem for path in Path(plans.__file__).parent.glob("*/*.sql")}


@pytest.mark.parametrize(
    "name", [name for name in named_queries() if name in SQL_QUERY_NAMES]
)
def test_query_matches_reference_sql(spark, warehouse, name):
    result = named_queries()[name](spark, warehouse.dir)
    expected = warehouse.sql(load_sql(name))
    assert all(list(row) == result.columns for row in expected[:1])
    assert_same_rows(result, expected)
