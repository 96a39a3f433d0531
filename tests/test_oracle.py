"""Every query with reference SQL returns the same rows as DuckDB at sf0.01."""

import pytest

from cartwheel.plans import checks, incremental, reports, silver, warehouse
from oracle import as_multiset, diff, duckdb_rows, sql_for, sql_names

MODULES = [silver, warehouse, reports, checks, incremental]


def query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sql_names())
def test_matches_duckdb(spark, sf001, name):
    got = query(name)(spark, sf001).collect()
    expected = duckdb_rows(sf001, sql_for(name))
    assert as_multiset(got) == as_multiset(expected), diff(got, expected)


def test_every_sql_has_a_query():
    for name in sql_names():
        assert callable(query(name))
