"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from offerline.scratch import scratch_scope
from offerline.session import build_session
from tests.builders import TABLE_SCHEMAS, make_edge_case_tables, write_tables
from tests.conditions import MANY_PARTITIONS_SETTINGS, configured, scalable_plans_only

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Thousands of small plans each run once, so the C1 JIT compiler with a large code cache is fastest.
    conf["spark.driver.extraJavaOptions"] = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
    )
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def own_scratch() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, object]], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(configured(spark, overrides))


@pytest.fixture
def spread_out(configure: Callable[[Mapping[str, object]], None]) -> None:
    configure(MANY_PARTITIONS_SETTINGS)


@pytest.fixture
def only_scalable_plans(spark: SparkSession) -> Iterator[None]:
    with scalable_plans_only(spark):
        yield


def _test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_data() -> str:
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )
