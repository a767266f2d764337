"""Apply Python functions to DataFrames in size-bounded Arrow batches, and materialize intermediate results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sized
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerline.scratch import materialize, create_scratch_folder, scratch_scope
from offerline.sources.files import escape_glob

MAX_BATCH_BYTES = 2**20
_MAX_BATCH_ROWS = 512
# Config overrides applied while a DataFrame is being materialized.
_LOW_RESOURCE_CONF = {
    # Upstream shuffle files are never read again once the result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending a batch to Python makes several off-heap copies, and that memory is rarely released.
    "spark.sql.execution.arrow.maxBytesPerBatch": "5m",
}


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes`` bytes. An oversized row gets its own batch."""
    for batch in batches:
        if batch.nbytes > max_bytes and batch.num_rows > 1:
            step = math.ceil(batch.num_rows / math.ceil(batch.nbytes / max_bytes))
            yield from split_batches(
                (batch.slice(start, step) for start in range(0, batch.num_rows, step)),
                max_bytes,
            )
        elif batch.num_rows:
            yield batch


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each partition via :func:`split_batches`. It must yield dicts of equal-length columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(split_batches(batches, max_bytes)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition's row iterator, keeping only the output columns in ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, estimated_bytes = [], 0
        for row in transform(
            row for batch in split_batches(batches) for row in batch.to_pylist()
        ):
            buffer.append(row)
            estimated_bytes += sum(
                len(value) for value in row.values() if isinstance(value, Sized)
            )
            if estimated_bytes >= MAX_BATCH_BYTES or len(buffer) == _MAX_BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, estimated_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def materialize_low_resource(df: DataFrame) -> DataFrame:
    """Call :func:`materialize` with settings that reduce executor disk and memory usage."""
    with _use_low_resource_conf(df.sparkSession):
        return materialize(df)


def keeping_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a document operator to materialize its result and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(docs: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = docs.sparkSession
        path = f"{create_scratch_folder(spark)}/rows"
        with scratch_scope(), _use_low_resource_conf(spark):
            result_df = operator(docs, *args, **kwargs)
            result_df.write.parquet(path)
        return spark.read.schema(result_df.schema).parquet(escape_glob(path))

    return wrapper


@contextmanager
def _use_low_resource_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _LOW_RESOURCE_CONF}
    for name, value in _LOW_RESOURCE_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
