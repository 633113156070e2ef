"""Each query with a SQL statement of its result matches it at sf0.01."""

import pytest

from tests.helpers import assert_same_rows, duckdb_rows
from workplan_analytics import jobs
from workplan_analytics.oracles import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    cols, expected = duckdb_rows(sf001, ORACLES[name])
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)
