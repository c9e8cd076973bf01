"""Compare each query against its DuckDB reference SQL, where one is defined."""

import sys
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from rosterdock.queries import all_queries
from rosterdock.sources.datasets import SCHEMAS, get_table_path
from tests.helpers import to_multiset

QUERIES = all_queries()
SQL_BY_QUERY = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures of the selected queries' columns and rows, run concurrently since each leaves most cores idle."""

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, to_multiset(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, request, name, tables):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(
                get_table_path(request.getfixturevalue(tables), table)
            ).create_view(table)
        expected = connection.sql(SQL_BY_QUERY[name])
        expected_columns = expected.columns
        expected_rows = to_multiset(expected.fetchall())
    columns, rows = results[name, tables].result()
    assert columns == expected_columns
    assert rows == expected_rows
    assert (
        rows or tables == "small_dir"
    ), "the odd tables should give every query something to find"
