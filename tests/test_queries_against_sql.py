"""Tests that each query with a SQL equivalent returns exactly the same columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.cases import QUERIES_WITH_SQL
from tests.support import LARGE_INPUT_CONF, assert_matches_sql


def compare(query, sql, spark, data_dir):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Submit the selected comparisons and yield their futures, keyed by test node ID.

    Several run concurrently because a single comparison leaves most cores idle.
    """
    large_input_session = spark.newSession()
    for name, value in {
        **LARGE_INPUT_CONF,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }.items():
        large_input_session.conf.set(name, value)
    inputs = {
        "sample": (spark, sample_dir),
        "awkward_and_sharded": (large_input_session, awkward_dir),
        "empty": (spark, empty_dir),
    }
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {}
        for item in selected_tests:
            query, sql, dataset_name = map(
                item.callspec.params.get, ("query", "sql", "tables")
            )
            futures[item.nodeid] = pool.submit(
                compare, query, sql, *inputs[dataset_name]
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward_and_sharded", "empty"])
@pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _ in QUERIES_WITH_SQL],
)
def test_query_matches_reference_sql(request, comparisons, query, sql, tables):
    comparisons[request.node.nodeid].result()
