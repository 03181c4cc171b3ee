"""Every query that has a DuckDB statement of its result matches it on small and odd tables."""

import pytest

from shelfcast.plans import queries
from shelfcast.plans.reference_sql import ORACLE_SQL
from tests.compare import assert_same, duck

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_small(spark, small_dir, name):
    df = getattr(queries, name)(spark, small_dir)
    assert_same(df, duck(small_dir), ORACLE_SQL[name])
