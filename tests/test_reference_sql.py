"""Every query with reference SQL returns exactly what the SQL returns, on clean and dirty tables."""

from __future__ import annotations

import pytest

from dialtone.plans import reference_sql, runners
from dialtone.plans.sql_catalog import QUERIES_WITH_SQL

from helpers import duckdb_over, frame_differences


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_dirty_tables(spark, odd_dir, name):
    got = getattr(runners, name)(spark, odd_dir).toPandas()
    want = duckdb_over(odd_dir).execute(reference_sql(name)).fetchdf()
    assert frame_differences(got, want) == []


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, mid_dir, name):
    got = getattr(runners, name)(spark, mid_dir).toPandas()
    want = duckdb_over(mid_dir).execute(reference_sql(name)).fetchdf()
    assert frame_differences(got, want) == []
