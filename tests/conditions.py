"""Context managers for overriding Spark settings and inspecting query plans in tests."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.compare import get_physical_plan

# Simulate large inputs with small data: many tiny partitions and no automatic broadcast joins.
MANY_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4096,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def configured(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within the block and restore them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def scalable_plans_only(spark: SparkSession) -> Iterator[None]:
    """Fail if a write or ``toArrow`` call in the block uses a Python UDF, Cartesian product or nested loop join."""
    df_class, plans = type(spark.range(0)), []
    original_init = DataFrameWriter.__init__
    original_to_arrow = df_class.toArrow

    def check_plan(df: DataFrame) -> DataFrame:
        plans.append(plan := get_physical_plan(df))
        assert not re.findall(
            "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
        ), plan
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda writer, df: original_init(writer, check_plan(df)),
        )
        patch.setattr(df_class, "toArrow", lambda df: original_to_arrow(check_plan(df)))
        yield
    assert plans


@contextmanager
def plans_written() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written within the block."""
    original_init = DataFrameWriter.__init__
    plans = []

    def record_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", record_plan)
        yield plans
