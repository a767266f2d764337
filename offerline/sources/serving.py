"""Serving stores for enriched listings.

Each store keeps one row per ``id`` and upserts on write. Because ids are derived deterministically
from a message's position, replays and duplicate deliveries are idempotent.
:class:`~offerline.sources.tables.KeyedTable` is the file-based equivalent.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerline.sources.tables import KeyedTable


class ServingStore(Protocol):
    """A store of rows keyed by ``id``."""

    def create(self, schema: StructType) -> None:
        """Create the store if it does not exist."""

    def upsert(self, df: DataFrame) -> None:
        """Insert or overwrite rows by ``id``."""


def align_to_table_schema(df: DataFrame, table: StructType) -> DataFrame:
    """Select and cast columns to match an existing table's schema, filling missing columns with null."""
    source_names = {
        column.name: column.name.lower()
        for column in table
        if column.name.lower() in df.columns
    }
    typed_columns = (
        F.expr(source_names.get(column.name, "NULL"))
        .cast(column.dataType)
        .alias(column.name)
        for column in table
    )
    return df.select(*typed_columns)


class FixedSchemaTable:
    """A :class:`ServingStore` backed by an externally created, file-based table whose schema is preserved."""

    def __init__(self, table: KeyedTable) -> None:
        self.table = table
        self.columns = table.read().schema

    def create(self, schema: StructType) -> None:
        """No-op: the table already exists."""

    def upsert(self, df: DataFrame) -> None:
        self.table.upsert(align_to_table_schema(df, self.columns))


@dataclass(frozen=True)
class CassandraTable:
    """A :class:`ServingStore` backed by Cassandra. An existing table keeps its schema.

    Requires the Spark Cassandra connector, registered under the name in ``catalog``:
    ``spark.sql.catalog.cassandra=com.datastax.spark.connector.datasource.CassandraCatalog``.
    """

    spark: SparkSession
    keyspace: str
    table: str
    catalog: str = "cassandra"
    replication: Mapping[str, str] = field(
        default_factory=lambda: {"class": "SimpleStrategy", "replication_factor": "1"}
    )

    @property
    def full_name(self) -> str:
        return f"`{self.catalog}`.`{self.keyspace}`.`{self.table}`"

    def definitions(self, schema: StructType) -> list[str]:
        """Return the DDL statements that create the keyspace and the table."""
        replication = ", ".join(
            f"'{name}' = '{value}'" for name, value in self.replication.items()
        )
        columns = ", ".join(
            f"`{column.name}` {column.dataType.simpleString()}" for column in schema
        )
        return [
            f"CREATE NAMESPACE IF NOT EXISTS `{self.catalog}`.`{self.keyspace}` WITH PROPERTIES ({replication})",
            f"CREATE TABLE IF NOT EXISTS {self.full_name} ({columns}) USING cassandra PARTITIONED BY (id)",
        ]

    def create(self, schema: StructType) -> None:
        for statement in self.definitions(schema):
            self.spark.sql(statement)

    def upsert(self, df: DataFrame) -> None:
        align_to_table_schema(df, self.spark.table(self.full_name).schema).writeTo(
            self.full_name
        ).append()


@dataclass(frozen=True)
class ElasticsearchIndex:
    """A :class:`ServingStore` backed by Elasticsearch. Requires the ``elasticsearch-spark`` connector."""

    nodes: str
    index: str = "product"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def writer_options(self) -> dict[str, str]:
        """Return the connector options for writing documents."""
        return {
            "es.nodes": self.nodes,
            "es.resource": self.index,
            "es.index.auto.create": "true",
            "es.mapping.id": "id",
            **self.options,
        }

    def create(self, schema: StructType) -> None:
        """No-op: the connector creates the index on the first write."""

    def upsert(self, df: DataFrame) -> None:
        df.write.format("org.elasticsearch.spark.sql").options(
            **self.writer_options()
        ).mode("append").save()
