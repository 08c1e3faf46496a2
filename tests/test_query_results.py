"""Compare each exact query with its reference SQL, or else with a brute-force implementation."""

import pytest

from hirelake.queries.catalog import QUERIES, has_sql
from tests.brute_force import REFERENCE_IMPLEMENTATIONS, IGNORED_COLUMNS, expected_rows
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    run_queries_concurrently,
    settings,
)

EXACT_QUERIES = [
    name for name in QUERIES if has_sql(name) or name in REFERENCE_IMPLEMENTATIONS
]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(request, tables):
    return request.getfixturevalue(f"{tables}_dir")


@pytest.fixture(scope="module")
def results(request, spark, tables, data_dir):
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_names = [test.callspec.params["name"] for test in module_tests]
    with settings(spark, CLUSTER_LIKE_CONF if tables == "odd" else {}):
        return run_queries_concurrently(
            spark, {name: QUERIES[name] for name in selected_names}, data_dir
        )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference(results, tables, data_dir, name):
    actual, plan = results[name].result()
    expected = expected_rows(name, data_dir)
    assert expected or tables == "empty"
    assert_same_rows(
        actual.drop_columns(IGNORED_COLUMNS.get(name, [])).to_pylist(), expected
    )
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
