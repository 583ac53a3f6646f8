"""Every query with a SQL definition returns exactly the same results as that SQL."""

import pytest

from billfold.catalogue import all_queries
from billfold.definitions import has_definition
from tests.comparison import assert_matches_definition


@pytest.mark.parametrize("name", list(filter(has_definition, all_queries())))
def test_query_matches_sql_definition(spark, any_dir, name):
    assert_matches_definition(all_queries()[name](spark, any_dir), any_dir, name)
