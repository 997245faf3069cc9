"""Compare each named query that has a SQL equivalent with DuckDB's result for that SQL."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.compare import assert_matches_sql
from tripmill.named_queries import named_queries


def queries_with_sql():
    for name, query in named_queries().items():
        sql_module_name = query.__module__.replace(".queries", ".sql")
        if find_spec(sql_module_name) and hasattr(
            import_module(sql_module_name), name.upper()
        ):
            yield pytest.param(
                query, getattr(import_module(sql_module_name), name.upper()), id=name
            )


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), sql, tables)
