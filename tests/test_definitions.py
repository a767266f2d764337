"""Test every query against its SQL definition.

A query on small tables leaves most cores idle, so each fixture runs the queries for its tests concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from offerline.definitions import load_definition, is_defined
from offerline.registry import named_queries
from offerline.scratch import scratch_scope
from tests.compare import assert_matches_sql, collect_records
from tests.conditions import MANY_PARTITIONS_SETTINGS, configured, scalable_plans_only

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if is_defined(name)]
# These queries report on a fixed set of entries, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "listing_profile": 32,
    "measure_correlations": 21,
    "route_rollup": 1,
}


def run_checks_in_parallel(spark, request, check):
    """Run ``check(name)`` for each selected test that uses the fixture and return the completed futures by name."""

    def run_check(name):
        with scratch_scope():
            return check(name)

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(run_check), name)
            for name in names
        }


def make_sql_check(spark, data_dir):
    return lambda name: assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, load_definition(name)
    )


@pytest.fixture(scope="module")
def on_sample_tables(spark, request, sample_data):
    return run_checks_in_parallel(spark, request, make_sql_check(spark, sample_data))


@pytest.fixture(scope="module")
def on_awkward_tables(spark, request, awkward_data):
    with configured(
        spark,
        {**MANY_PARTITIONS_SETTINGS, "spark.sql.session.timeZone": "Pacific/Chatham"},
    ), scalable_plans_only(spark):
        return run_checks_in_parallel(
            spark, request, make_sql_check(spark, awkward_data)
        )


@pytest.fixture(scope="module")
def on_empty_tables(spark, request, empty_data):
    return run_checks_in_parallel(
        spark, request, lambda name: collect_records(QUERIES[name](spark, empty_data))
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(on_empty_tables, name):
    assert len(on_empty_tables[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
