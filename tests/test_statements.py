"""Test that every query with a reference SQL statement matches the DuckDB result for that statement."""

import pytest

from nichegrid.queries.directory import get_all_queries
from nichegrid.queries.statements import has_statement
from tests.comparison import assert_matches_reference


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if has_statement(name)]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = get_all_queries()[name](spark, data_dir).toArrow()
    assert len(result) > 0
    assert_matches_reference(name, data_dir, result)
