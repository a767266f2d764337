"""The listing topic, backed by Kafka or a folder. Both produce rows with the ``MESSAGE`` schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.schemas import MESSAGE
from offerline.sources.cursors import CursorStore
from offerline.sources.dataset import stream_parquet
from offerline.sources.files import escape_glob

DEFAULT_TOPIC = "product"
# JSON payloads repeat field names and much of their text, which zstd compresses far better than the default Snappy.
_PAYLOAD_CODEC = "zstd"
# Maps Kafka column names to message column names.
KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "topic": "topic",
    "timestamp": "sent_at",
    "key": "msg_key",
    "value": "msg_value",
}


class Topic(Protocol):
    """A partitioned message log with at-least-once delivery."""

    def stream(self) -> DataFrame:
        """Return the messages as a streaming DataFrame."""

    def publish(self, encoded: DataFrame) -> None:
        """Publish one message per row. Expects columns ``row_seq``, ``row_hash``, ``msg_key`` and ``msg_value``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed :class:`Topic`. Requires the ``spark-sql-kafka-0-10`` package.

    A new reader starts at the earliest offset, so feeds started moments apart see the same
    messages, and does not fail on data loss. ``options`` overrides these defaults and accepts any other
    connector option: ``startingTimestamp`` for a later shared start, ``maxOffsetsPerTrigger``, or
    ``maxRecordsPerPartition`` to split a hot partition across several tasks.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        """Return the Kafka source options for this topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **self.options,
        }

    def stream(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.reader_options())
            .load()
        )

    def publish(self, encoded: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka(encoded).write.format("kafka").options(**options).save()


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    return records.select(
        *(
            F.col(kafka_col).alias(message_col)
            for kafka_col, message_col in KAFKA_COLUMNS.items()
        )
    )


def to_kafka(encoded: DataFrame) -> DataFrame:
    """Convert encoded listings to the key/value records that the Kafka sink expects."""
    return encoded.select(
        *(
            F.col(KAFKA_COLUMNS[kafka_col]).alias(kafka_col)
            for kafka_col in ("key", "value")
        )
    )


@dataclass(frozen=True)
class FolderTopic:
    """A :class:`Topic` stored as Parquet files, for archiving, replays and running without a broker.

    ``options`` are passed to Spark's file stream source; for example, ``maxBytesPerTrigger`` sets the batch size.
    """

    spark: SparkSession
    path: str
    name: str = DEFAULT_TOPIC
    shards: int = 8
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        return stream_parquet(self.spark, self.path, MESSAGE, **self.options)

    def read(self) -> DataFrame:
        """Return all messages so far, including redeliveries, as a batch DataFrame."""
        return self.spark.read.schema(MESSAGE).parquet(escape_glob(self.path))

    def publish(self, encoded: DataFrame) -> None:
        """Append the messages. Each offset is the row_seq, shifted as needed to follow all earlier offsets.

        Republishing an extract, for example after a restart, reuses its offsets and so adds only duplicates.
        """
        encoded.select(
            (F.col("row_seq") + self._reserve_offsets(encoded)).alias("msg_offset"),
            F.pmod(F.hash("msg_key"), F.lit(self.shards)).alias("msg_partition"),
            F.lit(self.name).alias("topic"),
            F.current_timestamp().alias("sent_at"),
            "msg_key",
            "msg_value",
        ).write.mode("append").parquet(self.path, compression=_PAYLOAD_CODEC)

    def _reserve_offsets(self, encoded: DataFrame) -> int:
        min_seq, max_seq, fingerprint = encoded.agg(
            F.min("row_seq"), F.max("row_seq"), F.bit_xor("row_hash")
        ).first()
        if min_seq is None:
            return 0
        offset_store = CursorStore(self.spark, f"{self.path}/_offsets")
        shift_key = f"shift_{fingerprint % 2**64:016x}"
        if (shift := offset_store.get(shift_key)) is None:
            last_reserved = offset_store.get("taken")
            shift = 0 if last_reserved is None else max(last_reserved + 1 - min_seq, 0)
            offset_store.save("taken", max_seq + shift)
            offset_store.save(shift_key, shift)
        return shift
