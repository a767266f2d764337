"""Start and monitor feeds: streaming queries that pass each micro-batch to a handler."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offerline.scratch import scratch_scope

# RocksDB keeps state on disk so it can exceed the heap; changelog checkpointing saves only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_feed(
    stream: DataFrame,
    handler: Callable[[DataFrame], None],
    checkpoint_path: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that passes each batch of new or updated rows to ``handler``, checkpointing to the given path.

    With a trigger ``interval`` the feed runs until stopped; without one it processes the available
    data and terminates. An uncommitted batch is replayed on restart, so ``handler`` must be idempotent.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope():
            handler(batch)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{interval.total_seconds():.3f} seconds"
        )
    with _state_store_defaults(stream.sparkSession):
        return writer.foreachBatch(process_batch).start()


def await_feeds(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def batch_label(batch: DataFrame) -> str:
    """Return a unique label for the current micro-batch that is stable across replays."""
    sc = batch.sparkSession.sparkContext
    return "-".join(
        sc.getLocalProperty(name)
        for name in ("sql.streaming.queryId", "streaming.sql.batchId")
    )
