"""Check every query that has a SQL equivalent against DuckDB on sample, edge-case and empty tables."""

from importlib import resources

import pytest

from stockloom.queries.cross_check import load_cross_check_sql
from stockloom.queries.index import discover_queries
from tests.helpers import assert_matches_sql

QUERIES = discover_queries()
SQL_FOLDER = resources.files("stockloom.queries") / "sql"
QUERIES_WITH_SQL = [name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").is_file()]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, load_cross_check_sql(name)
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_accepts_empty_tables(spark, empty_dir, name):
    expected_row_counts = {"approx_bronze_cardinalities": 17}
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_row_counts.get(
        name, 0
    )
