"""Base classes for views that are maintained incrementally from the topic.

A live view counts every message once, even with late or duplicate deliveries, and its content does
not depend on micro-batch boundaries. Sums and latest values are kept in Spark's state store.
Order-dependent results are recomputed from a narrow log, only for the keys in the batch and only
from the earliest timestamp the batch can affect. In both cases the output is upserted, so
replaying a batch is idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offerline.operators.merging import latest_per_key
from offerline.schemas import MESSAGE_ORDER, MESSAGE_POSITION
from offerline.scratch import materialize
from offerline.sources.dataset import empty_table
from offerline.sources.tables import KeyedTable, AppendOnlyTable
from offerline.sources.topic import Topic
from offerline.streaming.feeds import await_feeds, start_feed
from offerline.streaming.scope import BUCKET_COLUMN, Scope, with_bucket


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's time windows."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


class LiveView(ABC):
    """A materialized view updated by each micro-batch. Its data and checkpoint are stored under ``path``."""

    # Primary key columns of the result table.
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.result = KeyedTable(spark, f"{path}/result", self.keys, unique_input=True)

    @abstractmethod
    def changes(self, messages: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose new or updated rows are passed to :meth:`apply`."""

    def apply(self, batch: DataFrame) -> None:
        """Apply a micro-batch to the result table."""
        self.result.upsert(batch)

    def read(self) -> DataFrame:
        """Return the result as of the last micro-batch."""
        return self.result.read()

    def start(self, topic: Topic, interval: timedelta | None = None) -> StreamingQuery:
        """Consume the topic from the checkpoint: indefinitely with an ``interval``, otherwise until caught up."""
        return start_feed(
            self.changes(topic.stream()), self.apply, f"{self.path}/progress", interval
        )

    def catch_up(self, topic: Topic) -> DataFrame:
        """Process all available messages and return the result."""
        await_feeds([self.start(topic)])
        if not self.result.exists():
            self.apply(empty_table(self.spark, self.changes(topic.stream()).schema))
        return self.read()


class AggregatedView(LiveView):
    """A live view whose aggregates are kept in Spark's state store.

    The state retains every message's position, so messages count once no matter how late they arrive.
    """

    def first_deliveries(self, messages: DataFrame, *columns: str) -> DataFrame:
        """Select each message's timestamp, position and the given columns, dropping duplicate deliveries."""
        return messages.select(*MESSAGE_ORDER, *columns).dropDuplicates(
            list(MESSAGE_POSITION)
        )


class RecomputedView(LiveView):
    """A live view in which a late message can change existing results for its ``subject`` key.

    Per-key streaming state would send all messages for a hot key through one task. Instead, messages are
    logged by day and bucket, and recomputation uses operators that split large groups. Every stored
    table's keys include the bucket and a timestamp, so a :class:`Scope` can prune its files.
    """

    subject: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.log = AppendOnlyTable(
            spark, f"{path}/log", [BUCKET_COLUMN, "sent_at"], time="sent_at"
        )

    @abstractmethod
    def revise(self, new_messages: DataFrame) -> None:
        """Update the result table after these deduplicated messages have been appended to the log."""

    def apply(self, batch: DataFrame) -> None:
        new_messages = materialize(
            deduplicate_messages(with_bucket(batch, self.subject))
        )
        self.log.append(new_messages.drop("msg_value"))
        self.revise(new_messages)

    def read(self) -> DataFrame:
        return self.result.read().drop(BUCKET_COLUMN)

    def scope(self, df: DataFrame, timestamp: Column) -> Scope:
        """Build a scope covering each key in ``df`` from its earliest ``timestamp`` onward."""
        return Scope(df, self.subject, timestamp)

    def logged(self, scope: Scope) -> DataFrame:
        """Read and deduplicate the logged messages within a scope."""
        return deduplicate_messages(scope.of_log(self.log))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep one delivery of each message."""
    return latest_per_key(messages, MESSAGE_POSITION, ["sent_at"])
