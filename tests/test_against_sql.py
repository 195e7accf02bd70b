"""Check that each query with a DuckDB reference implementation matches it on every dataset."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from swipesift.catalogue import QUERIES
from swipesift.errors import InputError
from tests.support import LARGE_INPUT_CONF, assert_same_table, run_sql, session_settings


def _get_reference_sql(name):
    sql_module = import_module(
        QUERIES[name].__module__.replace(".queries", ".duckdb_sql")
    )
    return getattr(sql_module, name.upper(), None)


@pytest.fixture(
    scope="module", params=["sample_dir", "awkward_dir", "uniform_dir", "empty_dir"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(spark, request, data_dir, awkward_dir):
    """Return a future per selected query. Queries run concurrently because they mostly wait."""
    selected_tests = (
        item for item in request.session.items if item.path == request.path
    )
    query_names = {item.callspec.params["name"] for item in selected_tests}
    settings = LARGE_INPUT_CONF if data_dir == awkward_dir else {}

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(query_names)}


@pytest.mark.parametrize("name", list(filter(_get_reference_sql, QUERIES)))
def test_query_matches_reference_sql(name, outcomes, data_dir, empty_dir):
    if name == "ingest_csv_files" and data_dir == empty_dir:
        assert isinstance(outcomes[name].exception(), InputError)
    else:
        assert_same_table(
            outcomes[name].result(), run_sql(_get_reference_sql(name), data_dir)
        )
