"""Test that every query with a reference SQL implementation returns the same columns and rows as that reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from brinelab.plans import all_queries, sql
from tests.support.compare import assert_same_rows, collect_rows, run_reference_sql

# Both overwrite the catalog table "samples", so they must not run concurrently.
PUBLISH_QUERIES = {"full_etl_run", "publish_samples_table"}


@pytest.fixture(scope="session")
def outcomes(request, spark, data_dir):
    """Return a future for each selected query. Queries run concurrently because planning dominates on small tables."""
    selected = {
        item.callspec.params["query"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    }
    queries = all_queries()

    def run_query(name):
        return queries[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        return {
            name: (serial_pool if name in PUBLISH_QUERIES else parallel_pool).submit(
                run_query, name
            )
            for name in sorted(selected)
        }


@pytest.mark.parametrize("query", sql.list_sql_queries())
def test_query_matches_reference_sql(outcomes, data_dir, query):
    actual = outcomes[query].result()
    expected = run_reference_sql(data_dir, query)

    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(collect_rows(actual), collect_rows(expected))
